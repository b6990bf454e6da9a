"""Vectorised word tokenisation that avoids allocating a Python object per word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def build_translation_table(is_delimiter: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps delimiter bytes to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_delimiter(byte) else byte.lower() for byte in all_bytes)


WHITE_SPACE_TABLE = build_translation_table(bytes.isspace)
PUNCTUATION_TABLE = build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class TokenisedTexts(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> TokenisedTexts:
    """Split texts on the bytes that ``translation_table`` maps to spaces. A word's code is its vocabulary index."""
    data, text_offsets = flatten_bytes(texts)
    normalised = data.tobytes().translate(translation_table)
    in_word = np.zeros(len(normalised) + 2, bool)
    in_word[1:-1] = np.frombuffer(normalised, np.uint8) != ord(" ")
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalised.translate(None, b" ")),
    ]
    dict_array = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenisedTexts(
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, text_offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(vocabulary: pa.Array, stems: tuple[int, ...] = ()) -> np.ndarray:
    """Return 64-bit hashes: one row for the full words, then one row per prefix length (in bytes) in ``stems``."""
    data, offsets = flatten_bytes(vocabulary)
    starts, ends = offsets[:-1], offsets[1:]
    positions = concat_ranges(np.ones_like(starts), ends - starts)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        splitmix64_finalise((positions << 8 | data).astype(np.uint64)),
        out=prefix_sums[1:],
    )
    stops = [ends, *(np.minimum(ends, starts + length) for length in stems)]
    return np.stack(
        [
            splitmix64_finalise(
                prefix_sums[stop] - prefix_sums[starts] + np.uint64(salt)
            )
            for salt, stop in enumerate(stops)
        ]
    )


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_ids(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1
