import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_multiset,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "the shed and the thing in the shed"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Build a corpus of 60 clean documents with a shared footer, plus edge cases starting at doc_id 100."""
    rng = random.Random(8)
    data_dir = tmp_path_factory.mktemp("corpus")
    question, rows = generate_text(rng, 25), []
    for doc_id in range(60):
        lang = ["en", "de", "fr"][doc_id % 3]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 200, lang)}\n{FOOTER}",
                lang,
                ["a", None][doc_id % 2],
            )
        )
    rows += [
        (100, None, "en", "a"),
        (101, "", None, None),
        (102, "1234 ### 5678", "en", "a"),
        (103, rows[0][1], "en", "b"),
        (104, "whing " + rows[3][1], "en", "a"),
        (
            105,
            f"{generate_text(rng, 80)} {question} {generate_text(rng, 80)}",
            "en",
            "a",
        ),
        (106, generate_text(rng, 100_000), None, "b"),
        (None, generate_text(rng, 200), "en", "b"),
        rows[5],
    ]
    docs_df = spark.createDataFrame([(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df, str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus, tmp_path):
    docs_df, data_dir = corpus
    docs_df = with_conflicting_columns(docs_df)
    stage_results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        stage_results.append(
            (
                collect_multiset(docs_df, "doc_id")
                - collect_multiset(output_df, "doc_id"),
                collect_by_doc_id(output_df),
            )
        )
        docs_df = output_df

    assert [
        sorted(doc_id for (doc_id,) in dropped) for dropped, _ in stage_results[:4]
    ] == [[100, 101, 102], [], [5, 103, 104], [105]]
    trimmed_rows = stage_results[1][1]
    assert [doc_id for doc_id, row in trimmed_rows.items() if FOOTER in row.text] == [
        103
    ]
    assert all(row.n_chars == len(row.text) for row in trimmed_rows.values())
    word_counts = {
        doc_id: len(row.text.split()) for doc_id, row in stage_results[3][1].items()
    }
    copies = collect_multiset(docs_df, "doc_id")
    assert max(copies.values()) == 2 and sum(
        word_counts[doc_id] * n for (doc_id,), n in copies.items()
    ) > sum(word_counts.values())


def test_removes_rare_footer_and_preserves_text_of_duplicate_groups(spark, corpus):
    rng = random.Random(9)
    exact_text, near_text = (
        f"{generate_text(rng, 100)}\n{generate_text(rng, 100)}" for _ in range(2)
    )
    bodies = (
        [generate_text(rng, 60) for _ in range(400)]
        + [exact_text] * 20
        + [f"v{n} {near_text}" for n in range(20)]
    )
    rows = [
        (n, f"{body}\n{FOOTER}" if n % 40 == 0 else body, "en", "a", None)
        for n, body in enumerate(bodies)
    ]
    trimmed_df = corpus_pipeline.cut_repeated_lines(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), corpus[1]
    )
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(trimmed_df).items()
    } == dict(enumerate(bodies))
    assert set(
        collect_by_doc_id(
            corpus_pipeline.keep_one_of_each(spark, trimmed_df, corpus[1])
        )
    ) == {*range(400), 400, 420}


def test_run_applies_all_stages(spark, corpus):
    assert set(collect_by_doc_id(corpus_pipeline.run(spark, corpus[1]))) == {
        *range(60),
        106,
        None,
    }


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES]
)
def test_empty_input_returns_empty_output_with_same_schema(spark, corpus, stage):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    output_df = stage(spark, empty_df, corpus[1])
    assert output_df.isEmpty() and output_df.dtypes == empty_df.dtypes
