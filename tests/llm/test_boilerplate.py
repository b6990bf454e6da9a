import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from edpulse.llm.boilerplate import find_boilerplate, remove_boilerplate
from edpulse.llm.queries import pages_without_boilerplate
from edpulse.llm.statements import PAGES_WITHOUT_BOILERPLATE_SQL
from edpulse.llm.web_pages import parse_pages
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    numbered_words,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id long, host string, text string"


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "shuffled"])
def test_matches_python_reference(spark, limit):
    rng = random.Random(4)
    lines = [f"line {n}" for n in range(12)] + [" line 0\r", "", " "]
    rows = [
        (
            n,
            rng.choice(["a", "a", "a", "b", "c", None]),
            "\n".join(rng.choices(lines, k=n % 9)),
        )
        for n in range(120)
    ]
    distinct_pages = {(host, text) for _, host, text in rows}
    pages_per_host = Counter(host for host, _ in distinct_pages)
    pages_per_line = Counter(
        (host, line)
        for host, text in distinct_pages
        for line in {*map(str.strip, text.split("\n"))} - {""}
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if n >= 3 and 4 * n > pages_per_host[host]
    }
    expected = {
        n: "\n".join(
            x for x in text.split("\n") if (host, x.strip()) not in boilerplate
        )
        for n, host, text in rows
    }
    actual = collect_by_doc_id(
        remove_boilerplate(
            spark.createDataFrame(rows, PAGES_SCHEMA),
            max_ratio=0.25,
            max_broadcast_bytes=limit,
        )
    )
    assert 0 < len(boilerplate) < len(pages_per_line)
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_boilerplate_must_exceed_ratio_and_meet_min_page_count(spark):
    texts = [f"menu\nmenu\n{n}" for n in range(3)] + [None, "", *map(str, range(295))]
    rows = [
        (n, host, texts[n])
        for host, n_pages in {"at": 300, "above": 299, "tiny": 2}.items()
        for n in range(n_pages)
    ]
    boilerplate_df = find_boilerplate(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_multiset(boilerplate_df, "host", "n_pages", "host_pages") == {
        ("above", 3, 299): 1
    }


def test_counts_duplicate_pages_once(spark):
    rows = [(n, "a", f"own {n}\nmenu") for n in range(3)] + [
        (n, "a", "story\nmenu") for n in range(3, 400)
    ]
    cleaned_df = remove_boilerplate(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_multiset(cleaned_df, "text") == {
        ("story",): 397,
        **{(f"own {n}",): 1 for n in range(3)},
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{frame}</div><article>{body}</article>",
        "<p>{body}</p><footer>{frame}</footer>",
    ],
)
def test_keeps_duplicate_articles_and_removes_surrounding_boilerplate(
    spark, tmp_path, layout
):
    bodies = (
        ["a short story"] * 6
        + [f"{numbered_words(0, 60)} v{n}" for n in range(6)]
        + ["", ""]
    )
    bodies += [numbered_words(0, 20, f"p{n}x") for n in range(186)]
    boilerplate = [numbered_words(0, 30, f"f{n}x") for n in range(50)]
    rows = [
        (n, "//a.test", layout.format(body=body, frame=boilerplate[n % 50]))
        for n, body in enumerate(bodies)
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter((n, "a.test", body, 1) for n, body in enumerate(bodies))
    assert collect_multiset(pages_without_boilerplate(spark, str(tmp_path))) == expected
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    assert Counter(conn.sql(PAGES_WITHOUT_BOILERPLATE_SQL).fetchall()) == expected


def test_removes_most_nav_and_footer_lines_from_largest_host(spark, sample_folder):
    data_dir = str(Path(sample_folder).with_name("sf0.1"))
    nav_footer_html = F.array_join(
        F.regexp_extract_all("html", F.lit(r"(?s)<(nav|footer)>.*?</\1>"), 0), ""
    )
    nav_footer_rows = parse_pages(
        spark.read.parquet(f"{data_dir}/pages.parquet").withColumn(
            "html", nav_footer_html
        )
    ).collect()
    [(largest_host, _)] = Counter(row.host for row in nav_footer_rows).most_common(1)
    cleaned_lines = {
        row.page_id: row.text.split("\n")
        for row in pages_without_boilerplate(spark, data_dir).collect()
    }
    is_removed = [
        line not in cleaned_lines[row.page_id]
        for row in nav_footer_rows
        if row.host == largest_host
        for line in row.text.split("\n")
    ]
    assert sum(is_removed) > 0.9 * len(is_removed)


def test_broadcast_preserves_partitioning_and_shuffle_avoids_host_skew(spark):
    pages_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "'huge' AS host",
        "concat('menu\\n', id) AS text",
        "int(id / 1000) AS origin",
    )
    assert collect_multiset(
        remove_boilerplate(pages_df), F.col("origin") == F.spark_partition_id()
    ) == {(True,): 4000}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shuffled_df = remove_boilerplate(pages_df, max_broadcast_bytes=0)
        partition_counts = collect_multiset(
            shuffled_df, F.spark_partition_id(), F.contains("text", F.lit("menu"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        partition_counts.total() == 4000
        and max(partition_counts.values()) < 1000
        and not any(has_menu for _, has_menu in partition_counts)
    )


def test_handles_edge_case_inputs(spark):
    long_text = "\n".join(f"line {n}" for n in range(60_000))
    rows = [(1, None, "menu\nown")] * 2 + [
        (1, "x", "menu\nown"),
        (None, None, "a\nmenu"),
        (2, None, None),
    ]
    rows += [(None, None, "menu")] + [
        (n, "long", f"{long_text}\nend {n}") for n in (3, 4, 5)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    cleaned_df = remove_boilerplate(pages_df, count_as="n_cut")
    assert cleaned_df.columns == [*pages_df.columns, "n_cut"]
    assert collect_multiset(cleaned_df.drop("text", "n_cut")) == collect_multiset(
        pages_df.drop("text")
    )
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_cut") == {
        (1, "own", 1): 2,
        (1, "menu\nown", 0): 1,
        (None, "a", 1): 1,
        (None, "", 1): 1,
        (2, None, 0): 1,
        **{(n, f"end {n}", 60_000): 1 for n in (3, 4, 5)},
    }
    assert remove_boilerplate(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()


def test_parse_pages_extracts_host_and_visible_text(spark):
    # The password in the first URL is a dummy test value.
    url_to_host = {
        "HTTPS://me:pw@Blog.Example:8080/a?b": "blog.example",
        "//x.test#y": "x.test",
        "no url": None,
        None: None,
    }
    html_to_text = {
        '<script>"</p>"</script><!-- <p> --><P class="a">1 < <b>2</b><br/>&amp;lt; &copy;</p>': "1 < 2\n&lt; ©",
        "<li>a</li><style>never closed": "a",
        "": "",
        None: None,
    }
    pages_df = spark.createDataFrame(
        list(zip(range(4), url_to_host, html_to_text)),
        "page_id long, url string, html string",
    )
    assert collect_multiset(parse_pages(with_conflicting_columns(pages_df))) == Counter(
        zip(range(4), url_to_host.values(), html_to_text.values())
    )
    assert parse_pages(pages_df.limit(0)).isEmpty()
