"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of paragraphs (its lines).  Each paragraph is hashed to a
wide vector, and the fingerprint is the sum of the vectors modulo powers of two.
So paragraph order doesn't matter, equal multisets have equal fingerprints, and
a paragraph is inserted or deleted by adding or subtracting its vector.

A vector has two parts: 16 lanes modulo 2**64 that are uniform hashes of the
paragraph, for equality; and 256 lanes modulo 2**32 that count signed hashes of
its word pairs, plus their number, from which the likeness of two texts is
estimated: 1 minus the squared distance over the squared lengths' sum.  No text
of up to 2 GB, Spark's limit for a value, has enough word pairs to wrap a lane.

Defined cases: a missing text is empty; an empty text has the zero fingerprint,
which is alike to itself (1.0) and to nothing else (0.0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlens.llm.ordering import ranges_with_successors
from orderlens.llm.texts import filled, mixed, slices, word_hashes

EXACT_LANES, LIKENESS_LANES = 16, 256


def paragraph_sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint lanes of each text: exact lanes and likeness lanes."""
    lists = pc.split_pattern(texts, "\n")
    paragraphs = lists.flatten()
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    filled_in = pc.greater(pc.binary_length(paragraphs), 0)
    owner, paragraphs = owner[filled_in.to_numpy(zero_copy_only=False)], paragraphs.filter(filled_in)
    digests = b"".join(hashlib.shake_128(p.encode()).digest(8 * EXACT_LANES) for p in paragraphs.to_pylist())
    exact = np.zeros((len(texts), EXACT_LANES), np.uint64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        exact[owner[starts]] = np.add.reduceat(np.frombuffer(digests, np.uint64).reshape(-1, EXACT_LANES), starts, axis=0)
    hashes, first = word_hashes(paragraphs)
    counts = np.diff(first)
    inside = np.ones(len(hashes), bool)
    inside[first[:-1][counts > 0]] = False  # a pair stays within its paragraph; its first word pairs with nothing
    pairs = mixed(hashes + mixed(np.concatenate((np.zeros(1, np.uint64), hashes[:-1])) * inside)) if len(hashes) else hashes
    text_of = np.repeat(owner, counts)
    lane = text_of * (LIKENESS_LANES + 1) + (pairs % np.uint64(LIKENESS_LANES)).astype(np.int64)
    sign = 1.0 - 2.0 * ((pairs >> np.uint64(40)) & np.uint64(1))
    like = np.bincount(lane, sign, len(texts) * (LIKENESS_LANES + 1)).reshape(len(texts), -1)
    like[:, -1] = np.bincount(text_of, minlength=len(texts))
    return exact, like.astype(np.int64).astype(np.uint32)


def combined(exact: np.ndarray, like: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [base64.b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(exact, like, strict=True)]


def lanes(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data[: 8 * EXACT_LANES], np.uint64), np.frombuffer(data[8 * EXACT_LANES :], np.uint32)


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text."""
    return combined(*paragraph_sums(pa.array([text or ""], pa.large_string())))[0]


def inserted(print_: str, paragraph: str, times: int = 1) -> str:
    """The fingerprint after adding a paragraph ``times`` times (negative: after deleting it)."""
    (exact, like), (more, alike) = lanes(print_), lanes(fingerprint(paragraph))
    number = np.int64(times)
    return combined([exact + more * number.astype(np.uint64)], [like + alike * number.astype(np.uint32)])[0]


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How alike texts are, row by row, from their fingerprints' lanes: 0 to 1, and 1 for equal ones."""
    signed = lambda x: x[1][:, :-1].view(np.int32).astype(np.float64)
    a, b = signed(one), signed(other)
    total = (a**2).sum(axis=1) + (b**2).sum(axis=1)
    near = 1 - ((a - b) ** 2).sum(axis=1) / np.maximum(total, 1)
    near = np.where(total > 0, np.clip(near, 0, 1), 0.0)
    return np.where((one[0] == other[0]).all(axis=1), 1.0, near)


def compare_with_edits(documents: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of each text and of an edited form, and how near the text is to that and to the next one.

    The edited form has the last half of the characters replaced by as many of
    the next document's first ones (all, if it has fewer), by ascending ``doc_id``;
    the last document is followed by the first.  Rows without ``doc_id`` have no
    place in that order and are left out.
    """
    ordered = ranges_with_successors(documents.select("doc_id", "text").where("doc_id IS NOT NULL"), "doc_id", parts)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        """``rows`` ends with the successor of its last document."""
        texts = filled(rows["text"]).to_pylist()
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:], strict=False)]
        own = paragraph_sums(pa.array(texts, pa.large_string()))
        changed = paragraph_sums(pa.array(edited, pa.large_string()))
        here, after = (own[0][:-1], own[1][:-1]), (own[0][1:], own[1][1:])
        done = pa.RecordBatch.from_pydict({
            "doc_id": rows["doc_id"].slice(0, len(edited)),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": combined(*here), "edited_fingerprint": combined(*changed),
            "near_edited": likeness(here, changed), "near_next": likeness(here, after),
        })
        return done.filter(pc.invert(rows["guard"].slice(0, len(edited))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for rows in slices(batch, "text"):
                if last is not None:
                    rows = pa.Table.from_batches([last, rows]).combine_chunks().to_batches()[0]
                if rows.num_rows > 1:
                    yield compare(rows)
                last = rows.slice(rows.num_rows - 1)

    return ordered.mapInArrow(run, schema)
