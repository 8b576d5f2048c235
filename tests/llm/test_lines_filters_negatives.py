"""Line removal, the filter audit and hard negatives against brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import filter_audit, hard_negatives, line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"


def line_rows() -> list[tuple[int | None, str | None]]:
    """Made-up pages with a shared menu in several spellings, and odd texts."""
    rng = random.Random(4)
    menu = ["Home | News", "\thome | NEWS\r", "  Home | News", "ÉCOLE", "école"]
    rows = [(i, "\n".join([rng.choice(menu), f"Line {i}", "", rng.choice(["a", "b", "c"]), f"Line {i}"])) for i in range(30)]
    return [*rows, (40, None), (41, ""), (42, "\n\n"), (43, "A"), (44, "Home | News\nHome | News"), (44, "Home | News\nHome | News"), (None, "a\nz")]


def expected_lines(rows, least: int) -> Counter:
    key = lambda line: line.translate(LOWER).strip(BLANKS)
    held = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} - {""})
    found = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = "\n".join(line for line in lines if held[key(line)] < least)
        dropped = sum(held[key(line)] >= least for line in lines)
        found[doc_id, len(lines), dropped, kept, hashlib.sha256(kept.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("batches", [1, 3, 8])
def test_common_lines_go_from_every_document(spark, scratch, batches):
    rows = line_rows()
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept_text string")
    kept = line_dedup.without_common_lines(documents, scratch, batches, least_documents=6)
    assert Counter(map(tuple, kept.collect())) == expected_lines(rows, 6)


def test_runs_are_merged_by_level_and_adding_a_batch_again_changes_nothing(spark, scratch):
    store = line_dedup.LineStore(spark, scratch, buckets=3, least_documents=5)
    batches = [[(1, 1, 2), (2, number, 1)] for number in range(6)]
    frames = [spark.createDataFrame(rows, "high long, low long, documents long") for rows in batches]
    for number, counted in enumerate(frames):
        store.add_batch(number, counted)
    assert list(store.runs()) == [(0, 3), (4, 4), (5, 5)]
    # The line of every batch is known to be common from the merged run on, and is counted no further.
    assert {tuple(r) for r in store.totals().where("high = 1").collect()} == {(1, 1, 8)}
    before = sorted(map(tuple, store.totals().collect()))
    store.add_batch(5, frames[5])
    store.add_batch(2, frames[2])
    assert sorted(map(tuple, store.totals().collect())) == before
    assert [tuple(r) for r in store.common_lines().collect()] == [(1, 1)]


def test_a_new_batch_is_merged_with_runs_without_shuffling_them(spark, scratch):
    store = line_dedup.LineStore(spark, scratch, buckets=3)
    lines = spark.createDataFrame([(1, 1, 20), (2, 2, 1)], "high long, low long, documents long")
    store.add_batch(0, lines)
    known = store.read(store.runs()[0, 0]).where("documents >= 10").select("high", "low").hint("merge")
    plan = lines.repartition(3, "high", "low").join(known, ["high", "low"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def audit_rows() -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for i in range(120):
        words = [rng.choice("abcdefgh") * rng.randint(1, 40 if rng.random() < 0.5 else 2) for _ in range(rng.choice([5, 199, 200, 260]))]
        text = " ".join(words) + rng.choice(["", " #", " A" * 9])
        rows.append((i, text, rng.choice(["web", "books", None])))
    return [*rows, *((200 + i, rows[i][1], "web") for i in range(0, 120, 7)), (300, None, "web"), (301, "", ""), (302, " \x0b\n", None), (None, "", "web")]


def test_filter_audit_equals_brute_force(spark):
    rows = audit_rows()
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 310, 2)] + [(4, None, 1), (None, 1, 1)]
    flags = {}
    for doc_id, quality, toxic in labels:
        good, bad = flags.get(doc_id, (False, False))
        flags[doc_id] = (good or quality == 1, bad or toxic == 1)
    firsts = {}
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        firsts.setdefault(text or "", doc_id)
    judged = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)), doc_id is not None and firsts[text] < doc_id,
        )
        labelled = flags.get(doc_id, (False, False)) if doc_id is not None else (False, False)
        judged.append((source or "", {name for name, failed in zip("ABCDE", fails, strict=True) if failed}, *labelled))
    want, total = {}, Counter()
    for part in {j[0] for j in judged}:
        mine = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                earlier = set(order[: step - 1])
                gone = [j for j in mine if name in j[1] and not j[1] & earlier]
                total[part, name] += len(gone)
                want[part, order, step] = (
                    sum(not j[1] & {*earlier, name} for j in mine), len(gone), sum(name in j[1] and bool(j[1] & earlier) for j in mine),
                    sum(j[1] == {name} for j in mine), sum(j[2] for j in gone), sum(j[3] for j in gone),
                )
    documents = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, label int").repartition(5)
    got = filter_audit.audit(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(want) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 1000])
def test_carry_save_counts_equal_plain_ones(size):
    words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert filter_audit.positional_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * 0.4).tolist(), i % 5) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(0, 100, 3)]  # equal vectors, so equal scores
    odd = [(2000, None, 1), (2010, [1.0] * 6, None), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 2), (2040, [1.0, None] * 3, 0)]
    return [*rows, *odd, (2050, [0.5, 0.25], 3), (2060, [], 3), (30, rows[30][1], rows[30][2]), (None, [1.0] * 6, 1)]


@pytest.mark.parametrize("group_rows, block_anchors", [(100_000, 500), (50, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    rows = vector_rows()
    whole = {i: (v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)}
    ids = np.array(sorted(whole))
    vectors = np.array([[*np.floor(256 * np.array(whole[i][0])), *[0] * (6 - len(whole[i][0]))] for i in ids]).astype(int)
    labels = np.array([whole[i][1] for i in ids])
    want = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            near = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]][:5]
            want |= {(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(near, 1)}
    embeddings = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_bounds_leave_most_rows_unscored():
    """In clustered data, few rows overlap the windows of anchors below the root."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 300
    vectors = np.floor(centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16)) * 5)
    scored = []

    class Counting(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    rows = hard_negatives.Rows(np.arange(4000), np.arange(4000) % 20, vectors)
    rows.vectors = rows.vectors.view(Counting)
    anchors = np.arange(0, 4000, 20)
    assert len(list(rows.matches(anchors, anchors % 20, vectors[anchors], [None] * len(anchors)))) == 5 * len(anchors)
    assert len(scored) > len(anchors) and sum(scored) < 0.2 * 4000 * len(anchors)


def test_empty_tables_give_empty_results(spark, scratch):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    embeddings = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert line_dedup.without_common_lines(documents, scratch).collect() == []
    assert filter_audit.audit(documents, labels).collect() == []
    assert hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 100 == 0).collect() == []
