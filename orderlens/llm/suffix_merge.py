"""Front-coded runs of sorted suffixes, and merging them without comparing a known prefix twice."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    end = min(len(one), len(other))
    differing = int.from_bytes(one[known:end], "big") ^ int.from_bytes(other[known:end], "big")
    return end - (differing.bit_length() + 7) // 8


def common_suffix(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    if not size:
        return 0
    differing = int.from_bytes(one[-size:], "big") ^ int.from_bytes(other[-size:], "big")
    return ((differing & -differing).bit_length() - 1) // 8 if differing else size


@dataclass(slots=True)
class Suffix:
    """A suffix (``right``), what stands before it (``left``), and where it starts."""

    right: bytes
    left: bytes
    doc_id: int
    at: int
    copied: bool


def pack_run(suffixes: list[Suffix]) -> bytes:
    """Sorts suffixes and stores each as the length it shares with the one before and the rest."""
    suffixes.sort(key=lambda s: s.right)
    shared, previous = [], b""
    for s in suffixes:
        shared.append(common_prefix(previous, s.right))
        previous = s.right
    numbers = np.array([(h, len(s.right) - h, len(s.left), s.copied, s.doc_id, s.at)
                        for h, s in zip(shared, suffixes, strict=True)], np.int64).reshape(-1, 6)
    text = b"".join(part for h, s in zip(shared, suffixes, strict=True) for part in (s.right[h:], s.left))
    return zstandard.compress(len(suffixes).to_bytes(8, "little") + numbers.T.tobytes() + text, 3)


def read_run(packed: bytes) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a run in order, each with the length it shares with the one before."""
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data, np.int64, 6 * count, 8).reshape(6, count).T.tolist()
    place, previous = 8 + 48 * count, b""
    for shared, rest, before, copied, doc_id, at in numbers:
        previous = previous[:shared] + data[place : place + rest]
        place += rest
        yield shared, Suffix(previous, data[place : place + before], doc_id, at, bool(copied))
        place += before


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """All suffixes in order, each with the length it shares with the one before.

    A loser tree in which every waiting suffix knows how much it shares with the
    last one put out.  Of two suffixes, the one that shares more comes first, and
    no byte is read; only if they share equally much are they compared, from
    there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    sources = [*runs, *[iter(())] * (width - len(runs))]

    def beats(one, other):
        """Whether ``one`` comes first; the loser then knows what it shares with the winner."""
        if one is None or other is None:
            return other is None
        if one[0] != other[0]:
            return one[0] > other[0]
        a, b = one[1].right, other[1].right
        shared = common_prefix(a, b, one[0])
        first = a[shared : shared + 1] <= b[shared : shared + 1]
        (other if first else one)[0] = shared
        return first

    def pull(k):
        entry = next(sources[k], None)
        return None if entry is None else [entry[0], entry[1], k]

    losers: list = [None] * width

    def start(node):
        if node >= width:
            return pull(node - width)
        one, other = start(2 * node), start(2 * node + 1)
        if beats(one, other):
            losers[node] = other
            return one
        losers[node] = one
        return other

    winner = start(1)
    while winner is not None:
        shared, suffix, k = winner
        yield shared, suffix
        winner, node = pull(k), (k + width) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
