import math
import re
import textwrap
from collections import Counter

import pytest

from edpulse.llm.license_templates import templates_by_license
from edpulse.llm.licenses import match_templates, scan_licenses
from tests.llm.support import collect_multiset, with_conflicting_columns

FILES_SCHEMA = "doc_id long, repo string, path string, text string"


def make_license_text(name, prefix=""):
    """Return line-wrapped license text under a dummy copyright notice, with `prefix` on each line."""
    lines = [
        "Copyright (c) 2021 Example Widgets Ltd. All rights reserved.",
        "",
        *textwrap.wrap(templates_by_license()[name][-1]),
    ]
    return "".join(f"{prefix}{line}\n" for line in lines)


def run_license_scan(spark, files):
    files_df = spark.createDataFrame(
        [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    return [
        (row.license, row.origin, row.evidence)
        for row in scan_licenses(files_df).orderBy("doc_id").collect()
    ]


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    templates = {"A": "red green green blue", "B": "green blue 2.0", "C": "black"}
    texts = {1: "Red, green; blue and more", 2: "blue 2.0 blue 2.0", 3: "white"}

    def count_terms(text):
        words = re.findall(r"2\.0|[a-z]+", text.lower())
        return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])

    def compute_normalised_tfidf(text):
        doc_frequencies = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(4 / (1 + n)) for term, n in doc_frequencies.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text, template):
        return sum(
            weight * compute_normalised_tfidf(template).get(term, 0)
            for term, weight in compute_normalised_tfidf(text).items()
        )

    matches_df = match_templates(
        spark.createDataFrame(list(texts.items()), "key long, text string"),
        spark.createDataFrame(
            [*templates.items(), ("C", "black"), (None, "x"), ("D", None)],
            ["license", "text"],
        ),
        min_cosine=0.1,
    )
    assert {row.key: (row.license, row.cosine) for row in matches_df.collect()} == {
        1: ("A", pytest.approx(cosine_similarity(texts[1], templates["A"]))),
        2: ("B", pytest.approx(cosine_similarity(texts[2], templates["B"]))),
    }


def test_detects_every_license_from_file_header_and_spdx_tag(spark):
    files = []
    for name in templates_by_license():
        files.append((name, "LICENSE", make_license_text(name)))
        files.append((name, "a.py", make_license_text(name, "# ") + "\nimport os\n"))
        files.append(
            (name, "b.c", f"int x;\n// SPDX-License-Identifier: {name}\nint y;")
        )
    actual = [
        (license, origin) for license, origin, _ in run_license_scan(spark, files)
    ]
    assert actual == [
        (name, "license_file" if path == "LICENSE" else "header")
        for name, path, _ in files
    ]


def test_detects_wrapped_header_without_line_comment_prefixes(spark):
    code = "\n".join(f"value{n} = compute{n}()" for n in range(500))
    layouts = ["{}\n{}", '"""\n{}"""\n{}', "<!--\n{}-->\n{}"]
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-3.0"]
    cases = [
        (name, layout.format(make_license_text(name), code))
        for name in names
        for layout in layouts
    ]
    for name in names:
        clauses = re.split(r"(?<=[.:]) ", templates_by_license()[name][-1])
        cases.append(
            (
                name,
                "\r\n\r\n".join(
                    [*(textwrap.fill(clause, 78) for clause in clauses), code]
                ),
            )
        )
        cases.append((name, templates_by_license()[name][-1].replace(" ", "\n")))
    files = [
        ("r", "LICENSE", make_license_text("MPL-2.0")),
        *(("r", "file", text) for _, text in cases),
    ]
    assert run_license_scan(spark, files)[1:] == [
        (name, "header", "file") for name, _ in cases
    ]


def test_files_inherit_license_from_nearest_directory(spark):
    cases = {
        ("r", "LICENSE.txt", make_license_text("MIT")): (
            "MIT",
            "license_file",
            "LICENSE.txt",
        ),
        ("r", "top.py", "x"): ("MIT", "inherited", "LICENSE.txt"),
        ("r", "lib/COPYING", make_license_text("GPL-3.0")): (
            "GPL-3.0",
            "license_file",
            "lib/COPYING",
        ),
        ("r", "/lib//deep/er/x.py", "x"): ("GPL-3.0", "inherited", "lib/COPYING"),
        ("r", "lib/license.py", "def check_license(key): pass"): (
            "GPL-3.0",
            "inherited",
            "lib/COPYING",
        ),
        ("r", "lib/own.go", f"/*\n{make_license_text('ISC')}*/\npackage x"): (
            "ISC",
            "header",
            "lib/own.go",
        ),
        ("r", "library/y.py", "She lost her driving license on the way."): (
            "MIT",
            "inherited",
            "LICENSE.txt",
        ),
        ("r", "vendor/LICENSE", "Ask us first."): (
            "NOASSERTION",
            "license_file",
            "vendor/LICENSE",
        ),
        ("r", "vendor/z.py", "x"): ("NOASSERTION", "inherited", "vendor/LICENSE"),
        ("other", "lib/x.py", "x"): (None, "none", None),
        ("tie", "LICENSE", make_license_text("MIT")): (
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("tie", "COPYING", make_license_text("MIT")): (
            "MIT",
            "license_file",
            "COPYING",
        ),
        ("tie", "x.py", "x"): ("MIT", "inherited", "COPYING"),
    }
    assert run_license_scan(spark, list(cases)) == list(cases.values())


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "LICENSE", "Released under the MIT License."),
        (1, None, "a", None),
        (1, None, "a", None),
        (2, None, None, ""),
        (
            3,
            "r",
            None,
            "# note\n" * 100_000 + "word " * 200_000 + "\nLicensed under CC BY-NC 4.0.",
        ),
        (4, "r", "LICENSE", None),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(spark.createDataFrame(rows, FILES_SCHEMA))
    )
    assert collect_multiset(scanned_df, "doc_id", "license", "origin") == {
        (None, "MIT", "license_file"): 1,
        (1, "MIT", "inherited"): 2,
        (2, None, "none"): 1,
        (3, "CC-BY-NC-4.0", "header"): 1,
        (4, "NOASSERTION", "license_file"): 1,
    }
    assert run_license_scan(spark, []) == []
