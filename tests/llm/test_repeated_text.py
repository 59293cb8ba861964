"""Removed bytes against brute force over every string of the texts."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrubline.llm import repeated_text


def plain(texts, length):
    """Size, removed bytes, removed runs and hash of the rest for each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rest = bytes(b for b, g in zip(d, gone) if not g)
        rows.append((len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return rows


@pytest.mark.parametrize("length, task_strings", [(4, 10**6), (40, 10**6), (40, 200), (40, 0)])
def test_removal_matches_brute_force(spark, monkeypatch, length, task_strings):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "TASK_STRINGS", task_strings)
    rng = random.Random(length)

    def word(n):
        return "".join(rng.choices("abcdefghij é", k=n))

    passages = [word(n) for n in (length - 1, length, length + 1, 3 * length, 9 * length)]
    texts = [None, "", "x", word(length), "a" * (5 * length), "ab" * (3 * length)]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.5 else word(rng.randint(0, 4 * length)) for _ in range(4)))
    texts += [texts[10], texts[10], texts[11] + "!", texts[12][3:]]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    found = repeated_text.without_repeats(docs.repartition(4), length=length)
    got = found.select(
        "row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")), "n_spans", F.sha2("kept_bytes", 256)
    ).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain(texts, length)
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
