"""Utilities for processing Arrow batches of text on executors with bounded temporary memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
SLICE_ROWS = 512
# Approximate chunk size, in bytes, for splitting a long text into words.
RUN_BYTES = 2**17

_WHITESPACE_RE = re.compile(rb"\s")


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield size-limited slices of whole texts. A text above ``SLICE_BYTES`` gets its own slice."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_of: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_size`` (default: rows), plus any remainder."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += size_of(batch)
        if size >= min_size:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield combined[:last_cell_start]
        pending = combined[last_cell_start:]
    if pending is not None:
        yield pending


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def iter_word_chunks(
    text: bytes, overlap: int = 0
) -> Iterator[tuple[int, int, list[bytes]]]:
    """Split text on ASCII whitespace into chunks that share ``overlap`` words.

    Yields (index of the first word, number of words carried over from the previous chunk, words).
    """
    first_index, words, start = 0, [], 0
    while start < len(text):
        separator = _WHITESPACE_RE.search(text, start + RUN_BYTES)
        stop = separator.end() if separator else len(text)
        overlap_words = words[max(len(words) - overlap, 0) :]
        first_index += len(words) - len(overlap_words)
        words = overlap_words + text[start:stop].split()
        start = stop
        yield first_index, len(overlap_words), words


def sanitize_utf8(text: Column | str) -> Column:
    """Return valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply ``func`` to slices of :func:`sanitize_utf8` output in an Arrow UDF of type ``kind``."""

    @F.arrow_udf(kind)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_batch_slices(texts)]
        )

    return apply_to_slices(sanitize_utf8(text))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len(texts) + 1`` offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    content = np.frombuffer(byte_buffer or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def normalise_words(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-alphanumeric characters with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+ ?", " ")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, in order: ``vocabulary[codes[i]]`` is in text ``owners[i]``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def encode_tokens(token_lists: pa.Array) -> Tokens:
    """Dictionary-encode the non-empty tokens, given one token list per text."""
    tokens = pc.list_flatten(token_lists)
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return Tokens(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def count_pairs(text_indices: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count each (text index, code) pair. Return text indices, codes and counts, sorted by pair."""
    num_codes = int(codes.max(initial=0)) + 1
    pairs, counts = np.unique(
        text_indices.astype(np.int64) * num_codes + codes, return_counts=True
    )
    return pairs // num_codes, pairs % num_codes, counts


def group_into_lists(
    text_indices: np.ndarray, values: pa.Array, num_texts: int
) -> pa.Array:
    """Group values into one Arrow list per text. The input must be sorted by text index."""
    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a matrix. Inverse of :func:`matrix_to_lists`."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
