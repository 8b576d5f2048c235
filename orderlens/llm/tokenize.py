"""Token ids of whole texts, through the ``tokenizers`` library, word by word where that is exact.

Many vocabularies drop white space and never join characters across it.  For
those, a text's ids are the ids of its words in order, so each distinct word is
encoded once per Python worker and looked up afterwards.  A vocabulary that treats white
space otherwise is detected when it is loaded, and whole texts are encoded.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from orderlens.llm.texts import words

# Punctuation that may be cut from the end of a word without changing its ids.
TRAILING = ".,;:!?&*#%$"
CACHED_PIECES = 1_500_000
#: Text encoded at a time; the work arrays take about 25 times as much.
ENCODED_BYTES = 4 << 20


class TextEncoder:
    """Encodes columns of texts, remembering the words it has seen."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._by_word = self._separable()
        self._forget()

    def _separable(self) -> bool:
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        probes = ["ab", "Cd,", "7", "é.", "it's"]
        apart = [i for probe in probes for i in one(probe)]
        return all(one(gap.join(["", *probes, ""])) == apart for gap in (" ", "\n", " \t ")) and (
            one("ab,") == one("ab") + one(",") and one("AB") == one("ab")
        )

    def _forget(self) -> None:
        # Pieces are known by 64-bit hashes, in ascending order, which takes much less memory than a dictionary of texts.
        self._known = np.array([xxhash.xxh3_64_intdigest("")], np.uint64)
        self._start, self._length = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, np.fromiter((i for e in encoded for i in e), np.uint32, lengths.sum())])
        place = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, place, hashes)
        self._start = np.insert(self._start, place, starts)
        self._length = np.insert(self._length, place, lengths)

    @staticmethod
    def _halves(word: str) -> tuple[str, str]:
        """A word as a part to encode and trailing punctuation, where the ids don't change by it."""
        if "<|" in word:
            return word, ""
        body = word.rstrip(TRAILING)
        # The last letter must stay one in lower case: a dotted capital I turns into a letter and a mark.
        if not body or not body.lower()[-1].isalpha():
            return word, ""
        return (body.lower() if max(body) < "Ā" else body), word[len(body):]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and where each text's ids start (one entry more than texts).

        ``end_id``, if given, follows each text's own ids.
        """
        if self._by_word:
            ids, first = self._encode_words(texts)
        else:
            found = [e.ids for e in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            first = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
            ids = np.fromiter((i for x in found for i in x), np.uint32, first[-1])
        if end_id is not None:
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            first = first + np.arange(len(first))
        return ids, first

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct, codes, first = words(texts)
        pieces = [piece for word in distinct.to_pylist() for piece in self._halves(word)]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))
        if len(self._known) > CACHED_PIECES:
            self._forget()
        unknown = np.flatnonzero(self._known.take(np.searchsorted(self._known, hashes), mode="clip") != hashes)
        if len(unknown):
            new, which = np.unique(hashes[unknown], return_index=True)
            self._learn(new, [pieces[i] for i in unknown[which]])
        used = np.searchsorted(self._known, hashes).reshape(-1, 2)[codes].ravel()
        lengths = self._length[used]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._start[used] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.concatenate(([0], ends[1::2]))[first]


@functools.cache
def shared_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return TextEncoder(vocabulary)
