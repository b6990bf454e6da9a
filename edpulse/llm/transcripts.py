"""Parse plain-text transcripts into turns with a hidden Markov model (HMM) and render them as ChatML.

Each line's hidden state is a role plus whether the line starts or continues a turn. The speaker marker and other line
features are conditionally independent given the state. Training counts transitions and emissions over all labelled
transcripts in Spark, and new transcripts are segmented by Viterbi decoding.
"""

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.llm.batches import (
    compute_text_features,
    map_batches,
    split_batches,
    sanitised_text,
)
from edpulse.llm.bounded import collect_at_most

MAX_ROLES = 16
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURNS_SCHEMA = "turns array<struct<role: string, first_line: int, content: string>>"
# Matches "Name:", "### Name:", "**Name:**", "[name]", "<name>" or "<|name|>", with an optional leading timestamp.
_SPEAKER_MARKER = re.compile(
    r"\s{0,8}(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    r"(?:(?:#{1,6} ?|\*\*)?(\w{1,20}(?:\.? \w{1,20})?)(?:\*\*)?:(?:\*\*)?(?=\s|$)|[\[<]\|?(\w[\w ]{0,30})\|?[\]>]:?) ?"
)
# Hash speaker names into buckets to bound the model size regardless of their cardinality.
_SPEAKER_BUCKETS = 2**14
_SMOOTHING = 0.5
# Transitions are counted as an extra feature whose value is the previous state.
_TRANSITION = -1
# Initial state, before the first turn. Also indexes the last row of the transition matrix.
_START = -1


class TranscriptModel(NamedTuple):
    """HMM parameters as log-probabilities. State ``2 * i`` starts a ``roles[i]`` turn and ``2 * i + 1`` continues it.

    The last row of ``transitions`` is the initial distribution. ``emissions`` maps feature values to per-state vectors.
    """

    roles: list[str]
    transitions: np.ndarray
    emissions: list[dict[int, np.ndarray]]


class _Line(NamedTuple):
    """A non-blank line. Its speaker marker, if any, occupies the first ``marker_length`` characters."""

    number: int
    marker_length: int
    features: tuple[int, ...]


def fit_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit the HMM on all rows of ``text`` and ``turns``, an array of ``role`` and zero-based ``first_line``.

    Rows with a null anywhere in their turns are ignored. Rows are not deduplicated.
    """
    is_complete = F.forall(
        "turns", lambda turn: turn["role"].isNotNull() & turn["first_line"].isNotNull()
    )
    examples = examples.filter(is_complete).select(
        sanitised_text().alias("text"), "turns"
    )
    distinct_roles = examples.select(F.explode("turns.role")).distinct()
    roles = sorted(
        role for (role,) in collect_at_most(distinct_roles, MAX_ROLES, "roles")
    )

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in split_batches(batches, 0):
            for row in chunk.to_pylist():
                counts.update(_iter_training_events(row["text"], row["turns"], roles))
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.record_batch(
                [pa.array(column) for column in columns],
                names=["feature", "value", "state", "n"],
            )

    partial_counts = map_batches(
        examples, count_events, "feature long, value long, state long, n long"
    )
    count_tables = defaultdict(lambda: defaultdict(lambda: np.zeros(2 * len(roles))))
    for feature, value, state, n in (
        partial_counts.groupBy("feature", "value", "state").sum("n").collect()
    ):
        count_tables[feature][value][state] = n
    if not count_tables:
        return TranscriptModel([], np.zeros((1, 0)), [])

    states = np.arange(2 * len(roles))
    prev_states = np.append(states, _START)
    # A turn can only be continued by the role that started it.
    is_allowed = (states % 2 == 0) | (states // 2 == prev_states[:, None] // 2)
    smoothed_counts = is_allowed * (
        np.array([count_tables[_TRANSITION][prev_state] for prev_state in prev_states])
        + _SMOOTHING
    )
    transitions = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True),
        out=np.full(smoothed_counts.shape, -np.inf),
        where=is_allowed,
    )
    emissions = [
        _estimate_emissions(count_tables[feature])
        for feature in sorted(count_tables)
        if feature != _TRANSITION
    ]
    return TranscriptModel(roles, transitions, emissions)


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keys``, the ``turns`` parsed from its ``text``, and their ChatML rendering as ``chat``.

    Each turn has a ``role``, ``first_line`` and ``content``, stripped of the speaker marker and surrounding whitespace.
    Null or blank text, or a model fitted on no data, gives no turns and an empty chat. Ties between paths are broken
    by role sort order. Duplicate rows are preserved.
    """
    parsed = compute_text_features(
        transcripts,
        keys,
        _TURNS_SCHEMA,
        lambda texts: [[_parse_turns(t, model) for t in texts.to_pylist()]],
    )
    return parsed.withColumn("chat", render_chat(F.col("turns")))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in their content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.replace(turn["content"], F.lit("<|im_"), F.lit("< |im_"))
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _extract_line_features(lines: list[str]) -> list[_Line]:
    """Extract the speaker, speaker recurrence, layout flags, length and final punctuation of each non-blank line."""
    observations = []
    recent_speakers = [None, None]
    in_code_block = False
    after_blank = True
    uses_markers = None
    for line_number, line in enumerate(lines):
        stripped = line.strip()
        if not stripped:
            after_blank = not in_code_block
            continue
        marker = None if in_code_block else _SPEAKER_MARKER.match(line)
        uses_markers = bool(marker) if uses_markers is None else uses_markers
        speaker = recurrence = marker_length = 0
        if marker:
            name = (marker[1] or marker[2]).lower()
            marker_length = marker.end()
            speaker = 1 + zlib.crc32(name.encode()) % _SPEAKER_BUCKETS
            recurrence = 1 + [*recent_speakers, name].index(name)
            recent_speakers = [name, recent_speakers[0]]
        layout_flags = 4 * uses_markers + 2 * after_blank + bool(marker)
        length_bucket = (len(line) - marker_length).bit_length()
        observations.append(
            _Line(
                line_number,
                marker_length,
                (
                    speaker,
                    recurrence,
                    layout_flags,
                    length_bucket,
                    "?.!:".find(stripped[-1]),
                ),
            )
        )
        in_code_block = in_code_block ^ (stripped.count("```") % 2 == 1)
        after_blank = False
    return observations


def _iter_training_events(
    text: str, turns: list[dict], roles: list[str]
) -> Iterator[tuple[int, int, int]]:
    """Yield (feature, value, state) for every transition and emission in a labelled transcript."""
    pending_turns = sorted(turns, key=lambda turn: turn["first_line"])[::-1]
    prev_state = _START
    for line in _extract_line_features(text.split("\n")):
        state = _START if prev_state == _START else 2 * (prev_state // 2) + 1
        while pending_turns and pending_turns[-1]["first_line"] <= line.number:
            state = 2 * roles.index(pending_turns.pop()["role"])
        if state != _START:
            yield _TRANSITION, prev_state, state
            yield from (
                (feature, value, state) for feature, value in enumerate(line.features)
            )
        prev_state = state


def _estimate_emissions(counts: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Estimate emission log-probabilities, smoothed towards the marginal so rare values do not favour rare states."""
    table = np.array(list(counts.values()))
    table += _SMOOTHING * table.sum(axis=1, keepdims=True) / table.sum()
    return dict(zip(counts, np.log(table / table.sum(axis=0))))


def _parse_turns(text: str, model: TranscriptModel) -> list[tuple[str, int, str]]:
    lines = text.split("\n")
    observations = _extract_line_features(lines)
    if not observations or not model.roles:
        return []
    default_scores = np.zeros(2 * len(model.roles))
    scores = np.zeros((len(observations), len(default_scores)))
    for feature, table in enumerate(model.emissions):
        scores += [
            table.get(line.features[feature], default_scores) for line in observations
        ]

    turn_starts = [
        (line, state)
        for line, state in zip(observations, viterbi(scores, model.transitions))
        if state % 2 == 0
    ]
    turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
    return [
        (
            model.roles[state // 2],
            line.number,
            "\n".join(lines[line.number : end])[line.marker_length :].strip(),
        )
        for (line, state), end in zip(turn_starts, turn_ends)
    ]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Decode the most likely states from per-step log-likelihoods. ``transitions[-1]`` is the initial distribution."""
    best_scores = transitions[-1] + scores[0]
    backpointers = np.zeros(scores.shape, np.int8)
    for step in range(1, len(scores)):
        path_scores = best_scores[:, None] + transitions[:-1]
        backpointers[step], best_scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + scores[step],
        )
    path = [int(best_scores.argmax())]
    for step in range(len(scores) - 1, 0, -1):
        path.append(int(backpointers[step, path[-1]]))
    return path[::-1]
