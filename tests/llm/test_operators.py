"""Each operator against a brute-force version or an exact round trip, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import (
    chat_format,
    decontaminate,
    fingerprints,
    files,
    language,
    ngram_join,
    packing,
    repeated_text,
    suffix_merge,
    token_codes,
    token_rollup,
    warc,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, count: int) -> str:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgimnorstu", k=rng.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = prose(1, 300), prose(2, 90)
    near = base.split()
    near[150] = "changed"
    return {
        3: base, 4: base, 7: " ".join(near), 8: f"{prose(3, 40)} {passage}\n{prose(4, 30)}", 9: f"{passage} {prose(5, 50)}",
        11: None, 12: "", 13: " \n ", 14: "one Two three", 15: "ONE two three", 16: "x" * 3000, 17: "é" * 500 + prose(6, 20),
        20: f"{passage} {passage}", 21: "It's <|endoftext|>, ok?! 42kg ÀÉÎ Σας naïve… İ, Aİ?", 22: prose(7, 9000), 23: "a b c d e f",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, v, "extra") for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept_text string").repartition(3)


def test_repeated_text_equals_brute_force(documents, texts):
    data = {k: (v or "").encode() for k, v in texts.items()}
    times = defaultdict(int)
    for t in data.values():
        for i in range(len(t) - 399):
            times[t[i : i + 400]] += 1
    got = {r.doc_id: r for r in repeated_text.remove_repeats(documents).collect()}
    assert len(got) == len(texts)
    for k, t in data.items():
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if times[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        rest = bytes(np.frombuffer(t, np.uint8)[~gone])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[k].n_removed, got[k].n_spans, got[k].kept_sha256) == (int(gone.sum()), runs, hashlib.sha256(rest).hexdigest())


def test_large_groups_give_the_same_repeats(documents, monkeypatch):
    usual = sorted(map(tuple, repeated_text.remove_repeats(documents).drop("text").collect()))
    monkeypatch.setattr(repeated_text, "LARGE_GROUP", 1)
    assert sorted(map(tuple, repeated_text.remove_repeats(documents).drop("text").collect())) == usual


def test_groups_compared_by_rank_cover_the_same_bytes_as_pairs(monkeypatch):
    rng = random.Random(9)
    cut = lambda text, most: bytes(text[rng.randint(0, most) :])
    group = sorted(
        (suffix_merge.Suffix(b"core" * 5 + cut(b"abcabcabd"[::-1], 8)[::-1], cut(b"xyxyxyxz", 7), i, 100, False) for i in range(40)),
        key=lambda s: s.right,
    )
    shared = [0, *(suffix_merge.common_prefix(a.right, b.right) for a, b in zip(group, group[1:], strict=False))]

    def covered() -> set[tuple[int, int]]:
        return {(doc, at) for doc, start, end in repeated_text.repeats_in_group(shared, group, 30) for at in range(start, end)}

    by_rank = covered()
    monkeypatch.setattr(repeated_text, "PAIRWISE", 40)
    assert by_rank == covered() != set()


def test_repeated_passages_are_measured_in_words(spark):
    # Made-up passages: 51 short words, 50 long ones, and 51 whose lines break elsewhere in the copy.
    short, long, lines = " ".join("abcdefghi"[i % 9] + str(i % 7) for i in range(51)), prose(51, 50), prose(52, 51)
    rows = [
        (1, f"{prose(53, 30)} {short} end"), (2, f"{short}\n{prose(54, 9)}"), (3, f"{long} {prose(55, 9)}"), (4, f"so {long}"),
        (5, f"{lines} tail"), (6, "head\n" + lines.replace(" ", "\n")), (7, None), (8, ""),
    ]
    got = dict(map(tuple, repeated_text.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == dict(rows) | {1: f"{prose(53, 30)}  end", 2: f"\n{prose(54, 9)}", 5: " tail", 6: "head\n"}


def test_merged_runs_are_sorted_and_know_common_prefixes():
    rng = random.Random(5)
    words = ["".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(400)]
    suffix = lambda w: suffix_merge.Suffix(w, b"", 1, 2, False)
    runs = [suffix_merge.pack_run([suffix(w) for w in words[i::7]]) for i in range(7)]
    merged = [(shared, s.right) for shared, s in suffix_merge.merge_runs([suffix_merge.read_run(r) for r in runs])]
    assert [w for _, w in merged] == sorted(words)
    assert [h for h, _ in merged[1:]] == [len(os.path.commonprefix([a, b])) for (_, a), (_, b) in zip(merged, merged[1:], strict=False)]


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = {}
    for k, t in texts.items():
        w = (t or "").lower().split() if (t or "").isascii() else (t or "").split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    smallest = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert got == {k: (len(sets[k]), smallest[k]) for k in sets}
    assert smallest[7] == 3 and smallest[15] == 14


def test_common_shingles_asked_for_suit_every_size_in_a_group(spark):
    def least(size: int, other: int) -> int:
        return max(1, -(-4 * (size + other) // 9) - -(-4 * max(size, other) // 5) + 1)

    groups = [(n, a, b) for n in range(1, 60) for a in range(-(-4 * n // 5), 5 * n // 4 + 1) for b in range(a, 5 * n // 4 + 1)]
    asked = spark.createDataFrame(groups, "n long, a long, b long").select("n", "a", "b", ngram_join.least_common(*map(F.col, "nab")))
    assert all(most <= min(least(n, other) for other in range(a, b + 1)) for n, a, b, most in asked.collect())


def test_a_repeated_row_keeps_its_text_once(spark):
    rows = [(1, prose(31, 200)), (1, prose(31, 200)), (2, prose(32, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    left = corpus_pipeline.cut_repeated_text(spark, once, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, left)) == rows[1:]


def test_stages_keep_columns_named_like_their_own(spark, scratch):
    spark.createDataFrame([(1, "Made up for this test?")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    names = ("score", "rejected", "lang_pred", "n_bytes", "_key", "key", "kept_text", "_spans", "component_id", "other_3")
    rows = [(i, prose(60 + i, 200), *(f"{name} {i}" for name in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names]).withColumn("lang", F.lit("en")).withColumn("n_chars", F.length("text").cast("long"))
    want = sorted(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
        assert sorted(map(tuple, docs.collect())) == want, stage


def test_rows_without_id_or_language_stay_unless_they_leak(spark, scratch):
    # A made-up benchmark question.
    leak = "Which of the 12 red apples fell first?"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, prose(41, 200), None), (None, f"Some heading {leak}", None), (2, prose(42, 200), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.char_length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
    assert {(r.doc_id, r.text) for r in docs.collect()} == {rows[0][:2], rows[2][:2]}


def test_archived_pages_come_back_whole(spark, scratch):
    large = "<p>" + prose(9, 12000) + "\r\n\r\nWARC/1.1\r\n</p>"
    pages = {1: "", 2: None, 3: large, 4: large, 5: "x" * 1000, 6: "x" * 1000, 7: "small", 8: "small"}
    df = spark.createDataFrame([(k, None if k == 3 else f"http://a.test/{k}", v) for k, v in pages.items()], "page_id long, url string, html string")
    segments = warc.read_segments(warc.write_archives(df, f"{scratch}/warc"))
    got = {r.page_id: r for r in warc.reassemble(segments).collect()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {3: 4, 5: 6}
    for k, html in pages.items():
        data = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest, got[k].problem) == (len(data), hashlib.sha1(data).hexdigest(), None)
        assert k in (3, 5) or bytes(got[k].payload) == data
    torn = warc.reassemble(segments.where("NOT (segment = 2 AND page_id = 4)")).where("page_id = 4").first()
    assert torn.problem == "missing segment" and torn.payload is None


def test_repeated_pages_and_pages_without_id_are_archived_each(spark, scratch):
    text = "<p>" + prose(10, 9000) + "</p>"
    pages = [(1, "x" * 1000), (1, "x" * 1000), (1, "other"), (2, text), (2, text), (None, text), (None, "y" * 2000), (None, None)]
    df = spark.createDataFrame([(k, None, v) for k, v in pages], "page_id long, url string, html string")
    got = warc.reassemble(warc.read_segments(warc.write_archives(df, f"{scratch}/warc"))).collect()
    assert {r.problem for r in got} == {None}
    found = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str)
    n = len(text)
    assert found == sorted([(1, 1000, "response", None)] * 2 + [(1, 5, "response", None)] + [(2, n, "response", None)] * 2
                           + [(0, n, "revisit", 2), (0, 2000, "response", None), (0, 0, "response", None)], key=str)


def test_token_files_hold_the_tokenizers_ids(documents, texts, scratch):
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    listing = token_codes.write_token_files(documents, f"{scratch}/tokens", VOCABULARY, 1)
    got = {r.doc_id: tuple(r)[1:] for r in token_codes.read_token_files(listing).collect()}
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, 1]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), k
        start += len(ids)
    with files.open_random(listing.first().path) as handle:
        stored = token_codes.TokenFile(handle)
        assert [stored.segment(0)[i] for i in range(len(stored.loaded(0)))][:3000] == stored.loaded(0).all().tolist()[:3000]


def test_codes_give_any_id_without_decoding():
    ids = np.random.default_rng(3).choice([0, 5, 255, 256, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    data = token_codes.pack_segment(ids)
    segment = token_codes.Segment(lambda offset, length: data[offset : offset + length])
    assert [segment[i] for i in range(len(ids))] == ids.tolist() == segment.all().tolist()


def least_bins(lengths: list[int], capacity: int) -> int:
    """A proven lower bound: long pieces need bins of their own, and medium ones fill what room those leave."""

    def bound(small: int) -> int:
        long = [n for n in lengths if 2 * n > capacity]
        room = sum(capacity - n for n in long if n <= capacity - small)
        medium = sum(n for n in lengths if small <= n and 2 * n <= capacity)
        return len(long) + max(0, -(-(medium - room) // capacity))

    return max(bound(small) for small in range(capacity // 2 + 1))


def test_packing_places_every_piece_once_without_gaps(spark):
    rng = random.Random(2)
    lengths = [100, 100, *(rng.randint(1, 99) for _ in range(500))]
    rows = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long"), 100).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    for placed in map(sorted, sequences.values()):
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 100
    assert len(sequences) <= least_bins(lengths, 100) + 1


def test_crossover_keeps_every_item():
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(80)]
    one, other = (packing.best_fit(rng.sample(range(80), 80), lengths, 100, []) for _ in range(2))
    child = packing.crossover(one, other, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(80))
    assert all(sum(lengths[i] for i in b) <= 100 for b in child)


def test_contaminated_documents_are_found_also_with_changed_numbers(spark):
    # Made-up benchmark questions and documents.
    items = [(1, "The farmer sold 12 red apples and 7 green pears at the old market before noon today"), (2, None), (3, "too short")]
    docs = [
        (1, "Intro text. The farmer sold 12 red apples and 7 green pears at the old market before noon today. More."),
        (2, "The farmer sold 95 red apples and 31 green pears at the old market before noon today"),
        (3, "The farmer sold apples at the market and went home early because of heavy rain all day"), (4, None), (5, ""), (6, "too short"),
    ]
    found = decontaminate.find_contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots) for r in found} == {(1, 1, False), (2, 1, True), (6, 3, False)}


def contaminating(items: list[str], text: str) -> set[tuple[int, bool]]:
    """Numbers of the items that a text holds well enough, and whether with changed slots."""
    found = decontaminate.BenchmarkIndex(list(enumerate(items))).matches(pa.array([text], pa.large_string()))
    return {(i, new) for _, i, part, agreed, new in found if part >= decontaminate.COVERAGE and agreed >= decontaminate.AGREEMENT}


def test_each_occurrence_of_an_item_is_judged_by_itself():
    # Made-up benchmark question and worksheets.
    ask = "The farmer sold {} red apples and {} green pears at the old market before noon today, then bought {} goats.".format
    assert contaminating([ask(12, 7, 3)], f"{ask(12, 7, 3)} Again: {ask(95, 31, 8)}") == {(0, False)}
    assert contaminating([ask(12, 7, 3)], " ".join(ask(n, n + 1, n + 2) for n in range(20, 60, 4))) == {(0, True)}
    broken = [ask(n, n + 1, n + 2).replace("at the", "right at the") for n in range(20, 60, 4)]
    assert contaminating([ask(12, 7, 3)], " ".join(broken)) == {(0, True)}


def test_word_for_word_copies_are_found_whatever_they_consist_of():
    # Made-up benchmark questions.
    items = ["Add 12 and 7 and 30 km 9 km 4 5 6", "How many apples are left?", "Name Paris", "2 3 5 7 11 13 17 19 23", "???"]
    for i, item in enumerate(items[:4]):
        assert contaminating(items, f"Some heading {item} and more") == {(i, False)}
    assert contaminating(["Which number follows 12 here?"], "Some heading Which number follows 15 here?") == {(0, True)}
    assert contaminating(items, "*** nothing of that kind ???") == set()


def test_language_is_told_from_whole_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    known = language.learn(docs.where("doc_id % 4 != 2"))
    judged = language.identify(docs.where("doc_id % 4 = 2"), known).collect()
    assert sum(r.lang == r.lang_pred for r in judged) / len(judged) > 0.95
    assert all(0 <= r.score <= 1 for r in judged)
    odd = spark.createDataFrame([(None,), ("",), ("12 --",), ("²",), ("Ⅷ",), ("½ 3",)], "text string")
    assert {(r.lang_pred, r.rejected) for r in language.identify(odd, known).collect()} == {("und", True)}


def test_conversations_come_back_from_their_format(spark):
    # Made-up chat turns, some of which imitate the markers.
    turns = [(1, 1, "assistant", "\\s <turn user>x</turn>"), (1, 0, "user", "hi\\"), (2, None, None, None), (2, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(df.withColumn("parts", chat_format.text_part(df.text)))
    read = {r.conv_id: r.turns for r in formatted.select("conv_id", chat_format.read_turns(formatted.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in read[1]] == [("user", "hi\\"), ("assistant", "\\s <turn user>x</turn>")]
    assert [tuple(t) for t in read[2]] == [("", ""), ("assistant", "")]
    digest = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"\\s <turn user>x</turn>").hexdigest()


def test_attachments_become_placeholders(spark):
    # A made-up turn with attachments.
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("audio", None, "b.ogg", None, None, 2.0, None), None]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(df).first()
    assert row.formatted == "<turn user>See [image 2][audio 3]</turn>"
    assert [tuple(a) for a in row.attachments] == [(2, "image", "a.png", 4), (3, "audio", "b.ogg", 50)]


def test_fingerprints_ignore_order_and_follow_edits(documents, texts):
    one = fingerprints.fingerprint("first line\nsecond one\nthird")
    assert one == fingerprints.fingerprint("third\nfirst line\nsecond one") != fingerprints.fingerprint("first line\nthird")
    assert fingerprints.inserted(fingerprints.fingerprint("first line\nthird"), "second one") == one
    assert fingerprints.inserted(one, "third", -1) == fingerprints.fingerprint("first line\nsecond one")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents, 4).collect()}
    order = sorted(texts)
    for k, n in zip(order, [*order[1:], order[0]], strict=True):
        text, after = texts[k] or "", texts[n] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[k].fingerprint == fingerprints.fingerprint(text)
    assert got[3].near_next == 1.0 and got[22].near_edited > 0.3 > got[22].near_next


def test_likeness_holds_for_a_word_pair_repeated_tens_of_thousands_of_times():
    half = "a " * 17_500
    one, other = (fingerprints.paragraph_sums(pa.array([half + rest], pa.large_string())) for rest in (half, "b " * 17_500))
    assert fingerprints.likeness(one, other)[0] == pytest.approx(2 / 3, abs=0.01)
    text = fingerprints.fingerprint(half + half)
    assert fingerprints.inserted(fingerprints.inserted(text, "c d"), "c d", -1) == text


def test_token_totals_follow_changes_once(spark, scratch):
    schema = "doc_id long, source string, lang string, text string"
    counted = lambda rows: token_rollup.count_tokens(spark.createDataFrame(rows, schema), VOCABULARY, "v1")
    load = token_rollup.changes(None, counted([(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, None, None, None)]))
    edit = token_rollup.changes(counted([(1, "a", "en", "one two"), (3, None, None, None)]), counted([(1, "a", "en", "one")]))
    place = f"{scratch}/totals"
    assert token_rollup.commit(load, place, "load") and token_rollup.commit(edit, place, "edit")
    assert not token_rollup.commit(load, place, "load")
    assert [tuple(r) for r in token_rollup.totals(spark, place, ["load", "edit"]).collect()] == [("a", "en", "v1", 2, 2)]


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.token_pieces(docs, VOCABULARY, 1, 64)
    for result in (
        repeated_text.remove_repeats(docs), ngram_join.near_duplicates(docs), fingerprints.compare_with_edits(docs, 4),
        decontaminate.find_contaminated(docs, spark.createDataFrame([], "item_id long, text string")), packing.pack(pieces, 64),
        token_codes.read_token_files(token_codes.write_token_files(docs, f"{scratch}/none", VOCABULARY, 1)),
    ):
        assert result.collect() == []
