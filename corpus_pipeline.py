"""Five-stage pipeline that turns raw documents into a training mix: ``python corpus_pipeline.py <tables> <output>``.

Each stage takes a Spark session, the previous stage's output and the input table directory. Stages preserve the input
columns, regardless of their names, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.llm.boilerplate import remove_boilerplate
from edpulse.llm.decontamination import remove_contaminated
from edpulse.llm.language import fit_language_model, remove_rejected
from edpulse.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from edpulse.llm.queries import read_table, standard_mix
from edpulse.session import build_session
from edpulse.sources.scratch import checkpoint_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop the texts it rejects, including all texts with no letters.

    Filtering depends only on the text, so duplicate rows and rows with a null ``lang`` may be retained.
    """
    return remove_rejected(docs, fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source (including null) and recompute ``n_chars``. No rows are dropped.

    Exact and near duplicates count as one document, so their text is preserved for the deduplication stage.
    """
    cleaned_df = remove_boilerplate(docs, host="source", near_copies=SimilarityConfig())
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Texts with no words are never duplicates."""
    return remove_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps with the ``benchmark`` table. Null and empty texts never match."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights. Each row appears at most twice, and rows with no words are dropped."""
    return standard_mix(docs).documents


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix its sources for training."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
