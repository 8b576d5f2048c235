"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names (capitalised words within a sentence)
and units are replaced by typed placeholders, and the rest is lower-cased
without punctuation.  Windows of eight template words are looked up in a hash
table of the benchmark's windows, and so are windows of the plain words, which
find word-for-word copies whatever they consist of.

For each document and item with common windows, the words behind the
placeholders are compared: in a re-parameterised copy the same original value
always became the same new value.  A document may hold an item several times
with different values, so each occurrence is judged by itself.  A document is
contaminated by an item when an occurrence covers at least half of the item and
its slots agree.

Defined cases: missing texts match nothing; items of fewer than eight words are
looked up whole; items of fewer than four words are looked up word for word
only; repeated items each match; an empty benchmark matches nothing, nor does an
item without words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import filled, mixed, per_slice, words

WINDOW = 8
LEAST_WORDS = 4
COVERAGE = 0.5
AGREEMENT = 0.8
#: Items looked up in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000

NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*%?")
#: Units of measure and currency that a question can be restated in.
UNITS = {
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "lb",
    "ounce", "ounces", "pound", "pounds", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent",
}
SLOT_NUMBER, SLOT_UNIT, SLOT_NAME = (np.uint64(i) for i in (1, 2, 3))
EDGES = ".,;:!?\"'()[]{}«»“”*#"


class Template:
    """The template words of a column of texts."""

    def __init__(self, texts: pa.Array):
        distinct, self.codes, self.first = words(texts)
        self.surface = distinct.to_pylist()
        plain, literal = np.zeros(len(self.surface), np.uint64), np.zeros(len(self.surface), np.uint64)
        capital, closing = np.zeros(len(self.surface), bool), np.zeros(len(self.surface), bool)
        for i, word in enumerate(self.surface):
            core = word.strip(EDGES)
            closing[i] = word[-1] in ".!?:"
            plain[i] = literal[i] = xxhash.xxh3_64_intdigest(core.lower()) | 8
            if NUMBER.fullmatch(core):
                literal[i] = SLOT_NUMBER
            elif core.lower() in UNITS:
                literal[i] = SLOT_UNIT
            else:
                capital[i] = core[:1].isupper()
            if not core:
                plain[i] = 0
        starts = np.concatenate(([True], closing[self.codes[:-1]])) if len(self.codes) else np.zeros(0, bool)
        starts[self.first[:-1][np.diff(self.first) > 0]] = True
        self.plain = plain[self.codes]
        self.kinds = np.where(capital[self.codes] & ~starts, SLOT_NAME, literal[self.codes])
        #: The kinds that the words have where no sentence end comes before the text, as after a heading.
        self.kinds_inside = self.kinds.copy()
        opening = self.first[:-1][np.diff(self.first) > 0]
        self.kinds_inside[opening[capital[self.codes[opening]]]] = SLOT_NAME

    def word(self, place: int) -> str:
        return self.surface[self.codes[place]].strip(EDGES).lower()


def windows(parts: np.ndarray, width: int, least: int) -> np.ndarray:
    """Hashes of all windows of ``width`` parts; 0 for one with fewer than ``least`` words besides placeholders."""
    count = max(len(parts) - width + 1, 0)
    run, fixed = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    for k in range(width):
        part = parts[k : k + count]
        run = mixed(run + part)
        fixed += part > SLOT_NAME
    return np.where(fixed >= least, run, np.uint64(0))


class BenchmarkIndex:
    """Window hashes of benchmark items, with where each occurs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [i for i, _ in items]
        self.template = Template(pa.array([t or "" for _, t in items], pa.large_string()))
        first, by_width = self.template.first, defaultdict(list)
        for n, size in enumerate(np.diff(first).tolist()):
            if size:
                by_width[min(size, WINDOW)].append(n)
        self.tables = []
        for width, members in by_width.items():
            places = np.concatenate([np.arange(first[n], first[n + 1] - width + 1) for n in members])
            owners = np.concatenate([np.full(first[n + 1] - width + 1 - first[n], n) for n in members])
            self._add("plain", width, 1, [(windows(self.template.plain, width, 1)[places], places, owners)])
            if width >= LEAST_WORDS:
                least, opening = (width + 1) // 2, np.isin(places, first)
                usual, inside = (windows(k, width, least)[places] for k in (self.template.kinds, self.template.kinds_inside))
                opening &= usual != inside
                self._add("kinds", width, least, [(usual, places, owners), (inside[opening], places[opening], owners[opening])])

    def _add(self, parts: str, width: int, least: int, entries: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        run, places, owners = (np.concatenate(column) for column in zip(*entries, strict=True))
        order = np.argsort(run, kind="stable")
        order = order[run[order] != 0]
        if len(order):
            self.tables.append((parts, width, least, run[order], places[order], owners[order]))

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
        """Text number, item id, and coverage, slot agreement and whether any slot was changed in the best occurrence."""
        template = Template(texts)
        found: dict[tuple[int, int], set[tuple[int, int]]] = defaultdict(set)
        for parts, width, least, hashes, places, owners in self.tables:
            run = windows(getattr(template, parts), width, least)
            left = np.searchsorted(hashes, run)
            hits = np.flatnonzero(hashes[np.minimum(left, len(hashes) - 1)] == run)
            texts_of = np.searchsorted(template.first, hits, side="right") - 1
            for at, n in zip(hits.tolist(), texts_of.tolist(), strict=True):
                if at + width <= template.first[n + 1]:
                    for k in range(left[at], np.searchsorted(hashes, run[at], side="right")):
                        place = int(places[k])
                        # An item's first word can be taken for a name in the document, but has to be the same.
                        if self.template.kinds[place] <= SLOT_NAME or self.template.plain[place] == template.plain[at]:
                            found[n, int(owners[k])].update((place + i, at + i) for i in range(width))
        for (n, item), pairs in found.items():
            size = int(self.template.first[item + 1] - self.template.first[item])
            yield n, self.items[item], *self._best(template, size, pairs)

    def _best(self, template: Template, size: int, pairs: set[tuple[int, int]]) -> tuple[float, float, bool]:
        """Judges the occurrences that ``pairs`` of places in an item of ``size`` words and in a text make up."""
        best = (False, 0.0, 0.0, False)
        for occurrence in occurrences(pairs):
            coverage = len({original for original, _ in occurrence}) / size
            agreement, changed = self._slots(template, occurrence)
            best = max(best, (coverage >= COVERAGE and agreement >= AGREEMENT, coverage, agreement, not changed))
            if best == (True, 1.0, 1.0, True):
                break
        return best[1], best[2], not best[3]

    def _slots(self, template: Template, occurrence: Iterable[tuple[int, int]]) -> tuple[float, bool]:
        """The share of slots whose original value has one new value throughout, and whether any differs."""
        pairs = [(original, new) for original, new in occurrence if self.template.kinds[original] <= SLOT_NAME]
        became: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for original, new in pairs:
            became[self.template.word(original)][template.word(new)] += 1
        agreeing = sum(max(values.values()) for values in became.values())
        changed = any(old != new for old, values in became.items() for new in values)
        return (agreeing / len(pairs) if pairs else 1.0), changed


def occurrences(pairs: set[tuple[int, int]]) -> Iterator[Iterable[tuple[int, int]]]:
    """The ways to read common places of an item and a text as one occurrence of the item.

    Places at one distance are an unbroken copy.  Where words were put in or left
    out, the distance changes within a copy, so the item's other places are also
    taken from where they are nearest.  Last, all places together are an item
    whose parts are spread over the text.
    """
    by_distance, by_place = defaultdict(list), defaultdict(list)
    for original, new in sorted(pairs):
        by_distance[new - original].append((original, new))
        by_place[original].append(new)
    ordered = sorted(by_distance.items(), key=lambda entry: -len(entry[1]))
    yield from (own for _, own in ordered)
    if len(ordered) > 1:
        for distance, own in ordered:
            if len(own) < len(by_place):
                yield [(original, nearest(places, original + distance)) for original, places in by_place.items()]
        yield pairs


def nearest(places: list[int], wanted: int) -> int:
    """The one of some sorted places that is nearest to the wanted one."""
    at = bisect_left(places, wanted)
    return min(places[max(at - 1, 0) : at + 1], key=lambda place: abs(place - wanted))


def find_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, slot_agreement, changed_slots`` of each contaminated document and item.

    The benchmark is read in passes of bounded size, each sent to all tasks.
    """
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").toLocalIterator()]
    schema = "doc_id long, item_id long, coverage double, slot_agreement double, changed_slots boolean"
    texts = documents.select("doc_id", "text")
    result = None
    for start in range(0, max(len(items), 1), ITEMS_PER_PASS):
        shared = documents.sparkSession.sparkContext.broadcast(items[start : start + ITEMS_PER_PASS])
        found = texts.mapInArrow(per_slice("text", _matcher(shared)), schema)
        result = found if result is None else result.unionByName(found)
    return result.where((F.col("coverage") >= COVERAGE) & (F.col("slot_agreement") >= AGREEMENT))


def _matcher(shared):
    index: list[BenchmarkIndex] = []

    def match(rows: pa.RecordBatch) -> pa.RecordBatch:
        if not index:
            index.append(BenchmarkIndex(shared.value))
        docs = rows["doc_id"].to_pylist()
        found = [(docs[n], *rest) for n, *rest in index[0].matches(filled(rows["text"]))]
        names = ("doc_id", "item_id", "coverage", "slot_agreement", "changed_slots")
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
        columns = zip(*found, strict=True) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return match
