from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from edpulse.llm import queries, statements
from tests.llm.support import collect_multiset

TABLES = ["documents", "benchmark", "embeddings", "pages"]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.pages_without_boilerplate, statements.PAGES_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_duckdb_reference(spark, sample_folder, query, statement):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    result_df = query(spark, sample_folder)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall()) != Counter()


def test_token_counts_flag_long_documents(spark, sample_folder):
    counts_df = queries.token_counts(spark, sample_folder)
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert set(collect_multiset(counts_df, "over_limit", F.col("n_tokens") > 1024)) == {
        (True, True),
        (False, False),
    }


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_folder):
    data_dir = str(Path(sample_folder).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    # Exclude corrupted toxic documents: they keep their label even when no toxic words remain.
    confusion_matrix = collect_multiset(
        labelled_df.filter("toxic = 0 OR quality = 1"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 49 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_language_accuracy_on_held_out_documents(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder).filter("held_out")
    match_counts = collect_multiset(
        predictions_df.join(
            queries.read_table(spark, sample_folder, "documents"), "doc_id"
        ),
        F.expr("lang = lang_pred"),
    )
    assert match_counts[(True,)] > 99 * match_counts[(False,)]


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, tmp_path):
    for name, label_col, wrong_label in (
        ("documents", "lang", F.lit("xx")),
        ("labels", "toxic", 1 - F.col("toxic")),
    ):
        corrupted_label = F.when(queries.held_out(), wrong_label).otherwise(
            F.col(label_col)
        )
        df = queries.read_table(spark, sample_folder, name)
        df.withColumn(label_col, corrupted_label).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for query in (queries.toxicity_scores, queries.document_languages):
        scores = [
            dict(query(spark, path).select("doc_id", "score").collect())
            for path in (sample_folder, tmp_path)
        ]
        assert scores[0] == pytest.approx(scores[1])


def test_source_mix_meets_each_target_within_tolerance(spark, sample_folder):
    mix_df = queries.source_mix(spark, sample_folder)
    source_totals = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken").alias("taken"))
        .collect()
    )
    assert mix_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row["sum(size)"] for row in source_totals)
    )
    for row in source_totals:
        assert row.target <= 2 * row.source_size and row.taken == pytest.approx(
            row.target, rel=0.001
        )
