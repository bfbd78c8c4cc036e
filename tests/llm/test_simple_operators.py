"""Sharding, mixing, decontamination and fingerprints against plain Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, fingerprints, mixing, sharding
from tests.llm.helpers import DOCUMENTS, documents

ODD_TEXTS = [None, "", " \t\n", "one", "é", "Ünï cödé 文字", "a b c", "a b c", "x " * 3000]


def test_shards_are_stable_and_slots_gapless(spark):
    texts = [f"text {i % 50}" for i in range(600)] + [(None, "lost"), (None, None), (7, "again")]
    rows = sharding.shard_report(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    by_key = defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        by_key[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 16) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values())
    moved = sum(r.grown_shard == 16 for r in rows)
    assert 10 < moved < 75
    one = next(r for r in rows if r.doc_id == 3)
    assert (one.size, one.text_crc32) == (7, zlib.crc32(b"text 3"))


def test_shard_weights_hold_and_zero_closes(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"))
    shares = Counter(r.shard for r in sharding.shard_documents(ids, [1.0, 3.0, 0.0]).collect())
    assert set(shares) == {0, 1} and 2.7 < shares[1] / shares[0] < 3.3
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [0.0])


def poured(sizes, weights, epochs=3.0):
    """Water-filling step by step."""
    total, full, open_ = sum(sizes.values()), {}, dict(weights)
    while open_:
        level = (total - sum(full.values())) / sum(open_.values())
        over = [s for s in open_ if level * open_[s] > epochs * sizes[s] + 1e-9]
        if not over:
            return full | {s: level * w for s, w in open_.items()}
        for s in over:
            full[s] = epochs * sizes[s]
            del open_[s]
    return full


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_water_filling_targets(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(900):
        source = rng.choice(["a", "a", "a", "a", "b", "c", None] + ["d"] * (i % 40 == 0))
        text = None if i % 50 == 0 else " ".join("w" * rng.randint(1, 60))
        rows.append((i, text, "en", source, 0))
    got = mixing.mix_report(spark.createDataFrame(rows, DOCUMENTS)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    names = sorted((s for s in sizes if s), key=str) + [None]
    targets = poured(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    taken = Counter()
    assert sorted(r.doc_id for r in got) == list(range(900))
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_mix_takes_a_source_whose_target_is_just_below_its_size(spark):
    # Of 299 words the first source should give 99.67, the second 199.33.
    rows = [(i, "w " * 10, "en", "a", 0) for i in range(10)] + [(10, "w " * 199, "en", "b", 0)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    assert {r.doc_id: r.taken for r in mixing.mix_report(table).collect()} == {
        i: 10 if i < 10 else 199 for i in range(11)}
    assert mixing.materialise_mix(table).count() == 11


def test_mix_keeps_columns_and_handles_empty_tables(spark):
    table = documents(spark, ODD_TEXTS).withColumn("size", F.lit("mine"))
    mixed = mixing.materialise_mix(table)
    assert mixed.columns == table.columns
    assert {r["size"] for r in mixed.collect()} == {"mine"}
    assert mixing.mix_report(documents(spark, [])).count() == 0


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


@pytest.mark.parametrize("part", [2000, 7])
def test_contamination_matches_a_plain_scan(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART", part)
    rng = random.Random(5)
    vocabulary = ["ab", "Cd", "éf", "7", "文"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([30, 14, 13, 5, 5, 6, 0])] + [(10, None), (11, None)]
    texts = [say(40) for _ in range(5)] + ODD_TEXTS
    texts += [say(rng.randint(0, 60)) + ", " + items[i % 6][1].upper() for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contamination_report(documents(spark, texts), benchmark).collect()
    assert len(got) == len(texts)
    for r in got:
        words, hit, found = words_of(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = words_of(text)
            for i in range(max(1, len(w) - 12) if w else 0):
                part = w[i:i + 13]
                for j in range(len(words) - len(part) + 1):
                    if words[j:j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(found))
        assert r.items_sha256 == digest
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_removing_contaminated_documents_and_passages(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [f"Before it. {item}; after!", "clean text", None, f"{item} " + "long " * 400]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    table = documents(spark, texts)
    kept = decontamination.remove_documents(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(table, benchmark).collect()}
    assert cut[0] == "Before it; after!" and cut[1] == "clean text" and cut[2] is None
    assert decontamination.remove_documents(table, benchmark.limit(0)).count() == 4


def test_fingerprints_guarantee_shared_passages(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(f"w{rng.randint(0, 500)}" for _ in range(n))
    shared = say(fingerprints.GRAM + fingerprints.WINDOW - 1)
    texts = [f"{say(i)} {shared} {say(40 - i)}" for i in range(30)] + ["same " * 40, "", None, "one"]
    found = [r.f for r in documents(spark, texts).orderBy("doc_id")
             .select(fingerprints.winnow(F.col("text")).alias("f")).collect()]
    hashes = [{h.hash for h in f} for f in found]
    assert all(hashes[0] & h for h in hashes[1:30])
    assert [len(f) for f in found[31:]] == [0, 0, 1]
    # All grams are alike, so the rightmost position of each of the windows is kept.
    grams = 40 - fingerprints.GRAM + 1
    assert [h.position for h in found[30]] == list(range(fingerprints.WINDOW - 1, grams))


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_edited_texts_borrow_from_the_next_document(spark, count):
    rng = random.Random(count)
    texts = [rng.choice(["é", "a b", "word "]) * rng.randint(0, 9) for _ in range(count)]
    if count > 2:
        texts[5] = None
    rows = fingerprints.fingerprint_report(documents(spark, texts)).collect()
    assert len(rows) == count
    for r in rows:
        text, following = texts[r.doc_id] or "", texts[r.doc_id - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if edited == text:
            assert r.near_edited == 1 and r.fingerprint == r.edited_fingerprint
