"""Fingerprints and near-copy groups against brute force on rows that the tests build."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from scrubline.llm import simhash


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, linked):
    """The smallest item that each one reaches."""
    reach = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and reach[b] < reach[a]:
                    reach[a], changed = reach[b], True
    return reach


def test_fingerprints_match_a_plain_version():
    texts = [None, "", " \t\n", "One", "one two", "Ärger ÄRGER über\xa0alles und Mehr", "a b c d e A B C", "x\x1fy z " * 50]
    for text in texts:
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == plain_fingerprint(text), text


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_trie_join_connects_what_brute_force_connects(spark, max_bits, monkeypatch):
    rng = random.Random(max_bits)
    values = {0, 1, 3, 1 << 63, (1 << 64) - 1}
    for centre in [rng.getrandbits(64) for _ in range(12)]:
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = plain_components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    rows = spark.createDataFrame([(v, v) for v in signed], "id bigint, fingerprint bigint")
    monkeypatch.setattr(simhash, "CHUNK_ROWS", 300)
    got = {r["id"]: r["component"] for r in simhash.group_by_fingerprint(rows, max_bits).collect()}
    assert got == want


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, "a b c d"), (2, "A  b\nc d"), (None, "a b c d"), (4, None), (5, ""), (6, "x y z"), (6, "x y z"), (7, long), (8, long + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("own"))
    found = {(r["id"], r["component"]) for r in simhash.simhash_components(docs).collect()}
    assert found == {(1, 1), (2, 1), (None, 1), (4, 4), (5, 4), (6, 6), (7, 7), (8, 7)}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 4, 6, 7]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one two three four"), (None, "five six seven eight"), (None, "FIVE six seven eight"), (3, "red green blue"), (3, "north south east")]
    left = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r["text"].lower() for r in left.collect()) == sorted({text.lower() for _, text in rows})
