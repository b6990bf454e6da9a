"""Predefined corpus queries. Each takes a SparkSession and the input folder, and processes a full table."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small, join_nulls_equal
from edpulse.llm.boilerplate import remove_boilerplate
from edpulse.llm.decontamination import find_contamination
from edpulse.llm.language import fit_language_model, identify_language
from edpulse.llm.mixing import MixResult, mix_sources
from edpulse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from edpulse.llm.nearest import build_pivot_table, quantise, top_matches
from edpulse.llm.token_counts import count_tokens, load_counter
from edpulse.llm.toxicity import fit_toxicity_model, mark_toxic_spans, score_toxicity
from edpulse.llm.web_pages import parse_pages
from edpulse.sources.scratch import checkpoint_as_parquet, scratch_folder

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Flag the 25% of ids that are held out from training for model evaluation."""
    return (F.crc32(F.col(id_col).cast("string")) % 4 == 2).alias("held_out")


def token_counts(
    spark: SparkSession, folder: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Set ``cache_dir`` to persist counts."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(
        docs,
        load_counter(TOKENIZER),
        cache_dir or scratch_folder(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model fitted on the training split's labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = score_toxicity(
        docs, fit_toxicity_model(mark_toxic_spans(docs, labels.filter(~held_out())))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out(), "score", predicted.alias("predicted"), "spans"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(width=3, threshold=0.85),
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines repeated across a host's pages, returning each page's remaining text and removed line count.

    Pages with duplicate or near-duplicate main content are counted once, regardless of menus, ads and footers.
    """
    pages = checkpoint_as_parquet(
        parse_pages(read_table(spark, folder, "pages"), with_content=True)
    )
    cleaned = remove_boilerplate(
        pages,
        "page_id",
        count_as="n_lines_cut",
        near_copies=SimilarityConfig(),
        content="content",
    )
    return cleaned.drop("content")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for ids divisible by 50, quantising embeddings to steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_matches(
        build_pivot_table(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def standard_mix(docs: DataFrame) -> MixResult:
    """Build a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1 and using each document at most twice."""
    return mix_sources(
        docs,
        lambda names: dict(zip(names, cycle([5, 2, 1]))),
        volume=1.5,
        max_repeats=2,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``standard_mix`` samples from each document, with its source's size and target."""
    mix = standard_mix(read_table(spark, folder, "documents"))
    decisions = mix.decisions.withColumn("source", F.get("sources", 0))
    joined = join_nulls_equal(decisions, broadcast_if_small(mix.sources), ["source"])
    sampled_words = F.col("size") * F.col("copies")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )
