"""Licence detection with native Spark operators: TF-IDF cosine similarity to templates, then directory inheritance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import (
    broadcast_if_small,
    join_group_summary,
    join_nulls_equal,
)
from edpulse.llm.license_templates import standard_templates
from edpulse.sources.scratch import checkpoint_as_parquet

MIN_COSINE = 0.5
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(^|/)(\w+-)?((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
# Matches a leading block comment, consecutive comment lines, or any other single line.
_PASSAGE = r"(?md)\A\s*+/\*[\s\S]*?\*/|(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?+)++|.++"
# Matches a docstring or HTML comment, which may be followed by code without a blank line.
_BLOCK_COMMENT = r"(?s)\"{3}.*?\"{3}|'{3}.*?'{3}|<!--.*?(?:-->|\z)"
_LICENSE_KEYWORDS = r"licen[cs]e|rights\s+reserved|public\s+domain|hereby\s+granted|redistribution\s+and\s+use|cc0"
# Keywords that identify a header's continuation paragraphs: its conditions and disclaimer.
_CLAUSE = rf"(?i){_LICENSE_KEYWORDS}|redistribut|warrant|endorse|copyright\s+notice|free\s+to\s+copy"
_FIRST_PARAGRAPH = r"\A\s*+([\s\S]*?)\n\s*?\n"
# Version numbers such as 2.0 are tokenised as one word.
_WORD = r"[0-9]++(?:\.[0-9]++)*+|\p{L}[\p{L}0-9]*+"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns ``doc_id``, ``repo``, ``path``, ``license``, ``cosine``, ``evidence`` (the path the licence was read from)
    and ``origin``: ``license_file``, ``header``, ``inherited`` or ``none``. When ``origin`` is ``none``, ``license``,
    ``cosine`` and ``evidence`` are null.

    A licence file is matched against ``templates`` (``license``, ``text``) on its full text and its first paragraph.
    In other files, any comment block, docstring, paragraph or line with a licence keyword is a candidate header,
    regardless of position or wrapping, as is each run of such paragraphs with their legal clauses. If several match,
    the one with the highest template overlap is used, so a grant outranks a preceding "all rights reserved". A file
    with no header inherits from the nearest licence file in its own or an ancestor directory of the same repository.
    An unrecognised licence file yields ``NOASSERTION``, which is also inherited and shadows licence files higher up.

    Ties are broken by licence, then path, in ascending order. A null or empty text has no header, a null path inherits
    nothing, and a null ``repo`` is treated as a separate repository. Duplicate rows are preserved.
    """
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    is_license = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    scanned = checkpoint_as_parquet(
        files.select(
            "doc_id",
            "repo",
            "path",
            F.xxhash64("text").alias("content"),
            is_license.alias("is_license"),
            _extract_notices(F.col("text"), is_license).alias("notices"),
        )
    )
    file_key = ["doc_id", "repo", "path", "content"]
    notices = scanned.select(*file_key, F.explode("notices").alias("text")).withColumn(
        "key", F.md5("text")
    )
    matches = match_templates(
        notices.select("key", "text").distinct(), templates, min_cosine
    )
    candidate = F.struct(
        (-F.col("overlap")).alias("rank"),
        "license",
        "cosine",
        F.col("path").alias("evidence"),
    )
    best_matches = (
        join_group_summary(notices.drop("text"), matches, ["key"], "inner")
        .groupBy(file_key)
        .agg(F.min(candidate).alias("own"))
    )

    unknown_license = F.struct(
        F.lit(0.0).alias("rank"),
        F.lit(UNRECOGNISED).alias("license"),
        F.lit(None).cast("double").alias("cosine"),
        F.col("path").alias("evidence"),
    )
    file_licenses = checkpoint_as_parquet(
        join_group_summary(scanned.drop("notices"), best_matches, file_key).withColumns(
            {
                "own": F.coalesce("own", F.when(F.col("is_license"), unknown_license)),
                "directory": _parent_directories(F.col("path")),
            }
        )
    )
    with_inherited = join_group_summary(
        file_licenses, _resolve_inherited_licenses(file_licenses), ["repo", "directory"]
    )
    origin = (
        F.when(F.col("is_license"), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = with_inherited.withColumns(
        {"final": F.coalesce("own", "inherited"), "origin": origin}
    )
    return resolved.select(
        "doc_id",
        "repo",
        "path",
        "final.license",
        "final.cosine",
        "final.evidence",
        "origin",
    )


def match_templates(
    texts: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Match each (``key``, ``text``) row to its most similar template, dropping matches below ``min_cosine``.

    Returns ``key``, ``license``, ``cosine`` and ``overlap``, the dot product of the two sparse TF-IDF vectors.
    Terms are word unigrams and bigrams, weighted by ``1 + log(count)`` times IDF. IDF is computed from the templates
    only, so a text's result does not depend on the other texts being scanned.
    """
    templates = templates.select("license", "text").dropna().distinct()
    n_templates = templates.count()

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + F.log((1 + n_templates) / (1 + doc_freq))

    template_terms = _term_frequencies(
        templates.select(
            F.struct("license", F.md5("text").alias("id")).alias("key"), "text"
        )
    )
    template_terms = template_terms.withColumn(
        "idf", compute_idf(F.count("*").over(Window.partitionBy("term")))
    )
    tfidf = F.col("tf") * F.col("idf")
    template_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("key")))
    postings = template_terms.select(
        "term",
        "idf",
        F.struct("key.*", tfidf.alias("theirs"), template_norm.alias("norm")).alias(
            "hit"
        ),
    )
    inverted_index = checkpoint_as_parquet(
        postings.groupBy("term", "idf").agg(F.collect_list("hit").alias("hits"))
    )

    # All aggregations below are per key, so repartitioning the texts once avoids shuffling the exploded terms.
    texts = texts.repartition("key")
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF.
    terms = (
        _term_frequencies(texts)
        .join(broadcast_if_small(inverted_index), "term", "left")
        .fillna({"idf": 1.0})
    )
    term_hits = terms.select(
        "key", tfidf.alias("ours"), F.posexplode_outer("hits").alias("place", "hit")
    )
    dot_products = term_hits.groupBy("key", "hit.license", "hit.id", "hit.norm").agg(
        F.sum(F.col("ours") * F.col("hit.theirs")).alias("overlap"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("ours") ** 2)).alias(
            "squares"
        ),
    )
    text_norm = F.sqrt(F.sum("squares").over(Window.partitionBy("key")))
    # Floating-point sums are order-dependent, so round to keep ties and threshold checks deterministic.
    scored = dot_products.withColumns(
        {
            "cosine": F.round(F.col("overlap") / (text_norm * F.col("norm")), 9),
            "overlap": F.round("overlap", 6),
        }
    )
    best_match = F.min(
        F.struct((-F.col("cosine")).alias("rank"), "license", "cosine", "overlap")
    )
    matches = (
        scored.filter(F.col("cosine") >= min_cosine)
        .groupBy("key")
        .agg(best_match.alias("best"))
    )
    return matches.select("key", "best.license", "best.cosine", "best.overlap")


def _extract_notices(text: Column, is_license: Column) -> Column:
    """Extract candidate licence notices from a file's text."""

    def has_keyword(passage: Column) -> Column:
        return passage.rlike(f"(?i){_LICENSE_KEYWORDS}")

    text_and_title = F.array(text, F.regexp_extract(text, _FIRST_PARAGRAPH, 1))
    paragraphs = F.split(text, r"\n\s*\n")
    clauses = F.transform(
        paragraphs,
        lambda paragraph: F.when(paragraph.rlike(_CLAUSE), paragraph).otherwise(""),
    )
    clause_blocks = F.split(F.array_join(clauses, "\n"), r"\n\n++|\A\n|\n\z")
    passages = [
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (_PASSAGE, _BLOCK_COMMENT)
    ]
    headers = F.filter(F.concat(*passages, paragraphs, clause_blocks), has_keyword)
    return F.array_distinct(
        F.when(is_license & text.isNotNull(), text_and_title).when(
            has_keyword(text), headers
        )
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    words = texts.select(
        "key", F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0).alias("words")
    )
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms = words.select(
        "key", F.explode(F.concat("words", bigrams)).alias("term")
    ).dropna(subset="term")
    return terms.groupBy("key", "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path, outermost first."""
    return F.array_remove(
        F.array_remove(F.split(F.regexp_replace(path, "[^/]*+$", ""), "/"), ""), "."
    )


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Resolve the licence of each directory that has files, using the nearest licence file in it or an ancestor."""
    licenses_by_dir = file_licenses.filter("is_license").groupBy(
        "repo", F.col("directory").alias("ancestor")
    )
    directories = (
        file_licenses.select("repo", "directory").dropna(subset="directory").distinct()
    )
    depths = directories.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    candidates = join_nulls_equal(
        ancestors,
        licenses_by_dir.agg(F.min("own").alias("offer")),
        ["repo", "ancestor"],
        "inner",
    )
    return candidates.groupBy("repo", "directory").agg(
        F.max_by("offer", "depth").alias("inherited")
    )
