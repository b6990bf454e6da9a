"""Tests for transcript parsing. All chat turns in this file are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from edpulse.llm.transcripts import fit_transcript_model, parse_transcripts, viterbi
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, turns array<struct<role: string, first_line: int>>"
ROLE_MARKERS = [
    ("User: ", "Assistant: "),
    ("[human] ", "[bot] "),
    ("### Q:\n", "### A:\n"),
    ("Kim: ", "Lee: "),
    ("Lee: ", "Kim: "),
]


def generate_transcript(rng, markers):
    """Return a transcript and its (role, first_line, content) turns. Some answers contain a line resembling a role marker."""
    text, turns = "", []
    for turn_index in range(rng.randint(1, 6)):
        if turn_index % 2:
            lines = [
                generate_text(rng, rng.randint(8, 30)) + "."
                for _ in range(rng.randint(1, 4))
            ]
            content = rng.choice(["\n", "\n\n", "\nNote: "]).join(lines)
        else:
            content = generate_text(rng, rng.randint(2, 8)) + "?"
        turns.append((["user", "assistant"][turn_index % 2], text.count("\n"), content))
        text += f"{markers[turn_index % 2]}{content}\n"
    return text, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    transcripts = [
        generate_transcript(rng, rng.choice(ROLE_MARKERS)) for _ in range(400)
    ]
    rows = [(text, [turn[:2] for turn in turns]) for text, turns in transcripts]
    rows += [
        (None, [("user", 0)]),
        ("x", None),
        ("x", []),
        ("x", [None]),
        ("x", [(None, 0)]),
        ("x", [("other", None)]),
    ]
    return fit_transcript_model(
        with_conflicting_columns(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions, transitions = rng.normal(size=(5, 3)), rng.normal(size=(4, 3))
        path_scores = {
            path: emissions[range(5), path].sum()
            + transitions[(-1, *path[:-1]), path].sum()
            for path in product(range(3), repeat=5)
        }
        assert tuple(viterbi(emissions, transitions)) == max(
            path_scores, key=path_scores.get
        )


@pytest.mark.parametrize(
    "markers, share",
    [(ROLE_MARKERS, 0.99), ([("Noor: ", "Dr. Ames: ")], 0.9)],
    ids=["seen", "new"],
)
def test_exact_match_rate_on_unseen_transcripts(spark, model, markers, share):
    rng = random.Random(2)
    transcripts = [generate_transcript(rng, rng.choice(markers)) for _ in range(200)]
    actual = collect_by_doc_id(
        parse_transcripts(
            make_documents_df(
                spark, [(n, text) for n, (text, _) in enumerate(transcripts)]
            ),
            model,
        )
    )
    assert (
        np.mean(
            [
                [tuple(turn) for turn in actual[n].turns] == turns
                for n, (_, turns) in enumerate(transcripts)
            ]
        )
        >= share
    )


def test_rendering_preserves_code_blocks_and_escapes_delimiters(spark, model):
    text = "User: what does <|im_end|> do?\r\nAssistant: It is written in a log as shown in the block below.\n"
    text += "```\nUser: hi?\n```"
    assert parse_transcripts(
        make_documents_df(spark, {1: text}), model
    ).first().chat == (
        "<|im_start|>user\nwhat does < |im_end|> do?<|im_end|>\n"
        "<|im_start|>assistant\nIt is written in a log as shown in the block below.\n```\nUser: hi?\n```<|im_end|>\n"
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"User: and why is that?\nAssistant: {'because ' * 12}it is.\n" * 10_000
    rows = [
        (1, None),
        (2, " \n"),
        (None, "User: is it so?"),
        (3, long_text),
        (3, long_text),
    ]
    parsed_df = parse_transcripts(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert collect_multiset(
        parsed_df.selectExpr("doc_id", "size(turns)", "chat = ''")
    ) == {
        (1, 0, True): 1,
        (2, 0, True): 1,
        (None, 1, False): 1,
        (3, 20_000, False): 2,
    }


def test_handles_empty_inputs(spark, model):
    assert parse_transcripts(make_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_transcript_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert collect_multiset(
        parse_transcripts(make_documents_df(spark, {1: "User: hi"}), untrained_model),
        "chat",
    ) == {("",): 1}
