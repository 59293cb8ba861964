"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter

import pytest

from scrubline.llm import collocations
from scrubline.sources.tables import read_table


def plain_counts(rows, longest=5):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, n


def plain_collocations(rows, least, top):
    counts, n = plain_counts(rows)
    frequent = {p: f for p, f in counts.items() if f >= least}
    inside = Counter()
    for (lang, *words), f in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, *words[i : i + k])
                inside[key] = max(inside[key], f)
    found = []
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and inside[(lang, *words)] < a:
            cuts = [(frequent[(lang, *words[:k])], frequent[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return result


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_phrases_of_built_texts(spark, shards):
    rng = random.Random(shards)
    words = ["a", "b", "c", "New", "york", "über", "São", "x_y", "\U0001f600", "", "\t", ".", "\r\n", "!", "-"]
    rows = [(rng.choice(["en", "en", "de", None, "und", ""]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, "  \t "), *[("fr", "un deux trois quatre cinq six")] * 9, ("fr", "a " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS words", "3 AS shard")
    frequent, totals = collocations.frequent_phrases(docs, least=5, shards=shards)
    counts, n = plain_counts(rows)
    assert {(r["lang"], *r["phrase"].split(" ")): r["f"] for r in frequent.collect()} == {p: f for p, f in counts.items() if f >= 5}
    assert dict(totals.collect()) == {lang: count for lang, count in n.items() if count}
    got = sorted(map(tuple, collocations.collocations(frequent, totals, top=7).collect()))
    assert got == sorted(plain_collocations(rows, 5, 7))


def test_a_full_filter_changes_no_count(spark):
    rows = [("en", "one two three four five. " * 3), ("en", "two three one; two three")] * 4
    docs = spark.createDataFrame(rows, "lang string, text string")
    frequent, _ = collocations.frequent_phrases(docs, least=4, filter_bytes=8)
    counts, _ = plain_counts(rows)
    assert {("en", *r["phrase"].split(" ")): r["f"] for r in frequent.collect()} == {p: f for p, f in counts.items() if f >= 4}


def test_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(*collocations.frequent_phrases(docs)).count() == 0


def test_query_equals_plain_counting(spark, small_dir):
    rows = [(r["lang"], r["text"]) for r in read_table(spark, small_dir, "documents").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, small_dir).collect())) == sorted(plain_collocations(rows, 100, 2000))
