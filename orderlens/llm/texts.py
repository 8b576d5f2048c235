"""Columnar text helpers shared by the operators: bounded slices, words, shingles.

Words are maximal runs of bytes other than ASCII white space.  Every helper
works on whole texts; a missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def filled(column: pa.Array) -> pa.Array:
    """The texts as a string array in which missing texts are empty.

    They are copied to the start of a new buffer: ``ascii_lower`` garbles arrays
    whose first text starts further on, as in a slice.
    """
    return pc.fill_null(column.cast(pa.large_string()), "").take(pa.array(np.arange(len(column))))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges whose texts hold about ``limit`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.concatenate(([0], np.cumsum(size)[:-1])) // limit
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def per_slice(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], limit: int = SLICE_BYTES):
    """A function for ``mapInArrow`` that applies ``work`` to bounded slices of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                yield work(part)

    return run


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, each word's place among them in text order, and each text's first word.

    The last result has one more entry than there are texts.
    """
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))))
    coded = flat.filter(full).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), before[ends]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in text order, and each text's first word."""
    distinct, codes, first = words(texts)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))
    return hashed[codes], first


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    run = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        run = mixed(run + hashes[k : k + len(run)])
    found = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= width:
            found.append(np.unique(run[start : end - width + 1]))
        elif end > start:
            found.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
