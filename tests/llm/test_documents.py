"""Operators on documents against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinledger.llm import language, mixing, near_documents, packing, repeated_passages, toxicity
from coinledger.session import new_run_dir
from corpus_pipeline import drop_near_copies, drop_repeated_passages, drop_toxic, mix

SCHEMA = "doc_id long, text string, lang string, source string, size int, doc string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "ber", "tis", "dor", "vel", "gup")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(3)
    texts = [prose(rng, rng.choice([3, 40, 200])) for _ in range(40)]
    passage = prose(rng, 30)
    texts += [texts[0], texts[1] + " tail", passage + " " + prose(rng, 20), prose(rng, 20) + "\n" + passage,
              texts[2].replace("ka", "KA", 1), "", None, "  \n ", "é" * 60, "ab" * 100, "x" + "ab" * 90]
    made = [(i, t, "xx", [None, "s1", "s2", "s3"][i % 4], 7, "clash") for i, t in enumerate(texts)]
    return made + [made[5], (None, texts[0], None, "s1", None, None), (6, "another text of one id", "xx", None, 1, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_takes_each_source_near_its_target(docs, rows, none):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc.doc_id, r.doc.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    sizes = Counter()
    for r in got:
        assert r.size == len((r.doc.text or "").encode().split())
        assert 0 <= r.copies <= 3
        sizes[r.doc.source] += r.size
    targets = {r.doc.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-9
        taken = sum(r.size * r.copies for r in got if r.doc.source == source)
        assert abs(taken - target) <= 2 * max(r.size for r in got if r.doc.source == source)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (1, 2, 3), 3.0).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 300.0, None: 780.0})


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Shares by weight, cut at the cap, the excess shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, free = {}, set(order)
    while free:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets | {s: level * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in above}
        free -= above
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 20}, {"a": 10, "b": 20, "c": 5}, {"a": 7, "b": 14, "c": 21, None: 7}, {"a": 0, "b": 0},
    {"a": 0, "b": 9, "c": 1, "d": 500}, {"a": 5}, {"a": 100, "b": 1, "c": 1, "d": 100, "e": 2, "f": 3}])
def test_targets_equal_resharing_in_a_loop(spark, sizes):
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources, (1, 2, 3), 3.0).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_packing_keeps_every_token_once(docs, rows, none):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = os.path.join(folder, "byte_bpe_50k.json")
    rows = [*rows, (900, "a  <|endoftext|> b", *[None] * 4), (901, " " * 1_000_000 + "x", *[None] * 4)]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(rows[-2:], SCHEMA))
    pieces = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    expected = Counter()
    for r in rows:
        ids = [*whole.encode(r[1] or "", add_special_tokens=False).ids, 1]
        at = 0
        for n in packing.piece_lengths(len(ids), 64):
            expected[(r[0], at, np.array(ids[at:at + n], "<u4").tobytes(), len(ids))] += 1
            at += n
    assert Counter((p.doc_id, p.start, bytes(p.token_ids), p.doc_tokens) for p in pieces) == expected
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack_documents(none, vocabulary).count() == 0


def brute_components(rows: list[tuple]) -> dict[int, int]:
    sets: dict[int, list[frozenset]] = {}
    for r in rows:
        words = "".join(c.lower() if c.isascii() else c for c in r[1] or "").split()
        grams = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
        if r[0] is not None:
            sets.setdefault(r[0], []).append(grams)
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and any(a and b and 100 * len(a & b) >= 75 * len(a | b) for a in sets[i] for b in sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def test_near_documents_equal_brute_force(docs, rows, none):
    got = near_documents.link_documents(docs).collect()
    expected = brute_components(rows)
    assert len(got) == len(rows)
    assert all(r.component_id == expected.get(r.doc_id) for r in got)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)
    assert near_documents.link_documents(none).count() == 0


def test_members_apart_from_their_centre_keep_their_links(spark):
    """An invented family of edited copies, some of which are like another copy only."""
    rng = random.Random(8)
    family = [prose(rng, 120).split()]
    for _ in range(150):
        words = list(rng.choice(family[:1] * 3 + family[-40:]))
        for place in rng.sample(range(len(words)), rng.randint(0, 6)):
            words[place] = prose(rng, 1)
        family.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(family)]
    got = near_documents.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows)
    assert len({r.component_id for r in got}) > 1


def test_repeated_passages_equal_brute_force(docs, rows, none):
    first: dict[bytes, int] = {}
    for r in rows:
        data = (r[1] or "").encode()
        for p in range(len(data) - 49 if r[0] is not None else 0):
            first[data[p:p + 50]] = min(r[0], first.get(data[p:p + 50], r[0]))
    expected = Counter()
    for r in rows:
        data = (r[1] or "").encode()
        cut = set()
        for p in range(len(data) - 49 if r[0] is not None else 0):
            if first[data[p:p + 50]] < r[0]:
                cut |= set(range(p, p + 50))
        expected[(r[0], len(data), bytes(b for p, b in enumerate(data) if p not in cut))] += 1
    got = repeated_passages.remove_repeats(docs, docs.columns).collect()
    assert Counter((r.doc.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == expected
    assert repeated_passages.remove_repeats(none, ["doc_id"]).count() == 0


def test_cuts_take_only_the_characters_they_divide(spark):
    # Invented texts.  The accented letters share a byte, so the repeat ends inside them; the
    # replacement character stands in the text itself.
    passage = prose(random.Random(7), 20)
    texts = [(1, f"é{passage}é one"), (2, f"own \ufffd mark ũ{passage}è two")]
    got = drop_repeated_passages(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect())) == [texts[0], (2, "own \ufffd mark  two")]


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30)))
            for _ in range(7)]
    coded = [repeated_passages.read_run(*repeated_passages.front_code(r), [1] * len(r), iter(r)) for r in runs if r]
    merged = list(repeated_passages.merge_runs(coded))
    assert [s for _, s, _ in merged] == sorted(s for r in runs for s in r)
    for (_, a, _), (shared, b, _) in zip(merged, merged[1:], strict=False):
        assert os.path.commonprefix([a, b])[:shared] == b[:shared]


def test_toxicity_is_learnt_from_labels_and_held_out_rows(spark, none):
    """Made-up insults in invented prose; a fifth of the ids is never learnt from."""
    rng = random.Random(9)
    insults, made, labels = ["zzugrump", "qwaxxle"], [], []
    for i in range(400):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(insults))
        made.append((i, " ".join(words), None, None, 0, ""))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*made, (None, None, None, None, None, None), (900, "", "", "", 0, "")], SCHEMA)
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = toxicity.score_toxicity(docs, model, ["doc_id", "size"]).collect()
    assert len(got) == 402
    assert all(r.predicted == (r.doc.doc_id is not None and r.doc.doc_id < 400 and r.doc.doc_id % 4 == 0) for r in got)
    blank = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, blank, ["doc_id"]).collect()} == {0}


def test_languages_of_texts_not_learnt_from(spark):
    """Two invented languages with letters of their own."""
    rng = random.Random(4)
    other = [w.translate(str.maketrans("aeiou", "äéíøy")) for w in WORDS]
    made = [(i, " ".join(rng.choices(WORDS if i % 2 else other, k=25)), "one" if i % 2 else "two", None, 0, "")
            for i in range(200)]
    odd = [(None, None, None, None, 0, ""), (500, "12 34!", "one", None, 0, "")]
    docs = spark.createDataFrame(made + odd, SCHEMA)
    got = language.identify(docs, language.fit(docs), ["doc_id", "lang"]).withColumn(
        "held", F.expr("crc32(CAST(CAST(doc.doc_id AS STRING) AS BINARY)) % 5 = 0")).collect()
    assert len(got) == 202 and sum(bool(r.held) for r in got) > 20
    for r in got:
        known = r.doc.doc_id is not None and r.doc.doc_id < 200
        assert r.lang_pred == (r.doc.lang if known else "und")
        assert 0 <= r.score <= 1


@pytest.mark.parametrize("text", ["½", "12 ²", "③ 4,5", "", None])
def test_number_signs_are_no_letters(spark, text):
    model = language.LanguageModel(["xx"], np.ones((1, language.BINS), np.float32), np.ones(language.BINS, np.float32))
    one = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert language.identify(one, model, ["doc_id"]).first().lang_pred == "und"


def test_names_with_dots_stay(docs):
    """Every stage that keeps the columns of its input keeps awkward names too."""
    dotted = docs.withColumnsRenamed({"doc": "a.b"})
    model = toxicity.ToxicityModel(b"", b"", 0.0)
    empty = language.LanguageModel([], np.zeros((0, language.BINS), np.float32), np.ones(language.BINS, np.float32))
    assert mixing.mixed_documents(dotted).columns == dotted.columns
    for found in (toxicity.score_toxicity(dotted, model, dotted.columns), language.identify(dotted, empty, dotted.columns),
                  repeated_passages.remove_repeats(dotted, dotted.columns)):
        assert found.select("doc.*").columns == dotted.columns and found.count() == docs.count()


def test_pipeline_stages_keep_the_columns(spark, docs):
    """Stages drop documents, never columns; nothing is toxic where nothing is labelled."""
    dotted = docs.withColumnsRenamed({"doc": "a.b"})
    folder = new_run_dir(spark, "stages")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert drop_toxic(spark, dotted, folder).count() == docs.count()
    for stage in (drop_toxic, drop_near_copies, drop_repeated_passages, mix):
        kept = stage(spark, dotted, folder)
        assert kept.columns == dotted.columns
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
    kept = {r.doc_id for r in drop_near_copies(spark, dotted, folder).select("doc_id").collect()}
    assert 0 in kept and 40 not in kept  # made as a copy of the first text
