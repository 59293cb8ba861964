"""Secrets against the plain patterns, guess costs against a full search, and made-up credentials in prose."""

import functools
import hashlib
import math
import os
import random
import re

from scrubline.llm import secrets
from scrubline.sources.tables import read_table

WORDS = {"sun": 1.0, "flower": 2.0, "sunflower": 2.5, "pass": 1.2, "required": 2.2}


def plain_base(text):
    spans = []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans += [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], secrets.BASE_KINDS.index(s[0])))


def test_fixed_kinds_match_the_plain_patterns():
    # Credentials here and below are made up for the test.
    rng = random.Random(5)
    pieces = [*" \"':=_éſK", "password", "Token", "api_key", "APIKEY", "secret=", "AKIA", "AKIAB7", "0a1b2c3d4e5f6789", "abc", "=Q+/"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert secrets.base_spans(text) == plain_base(text), text
        assert set(plain_base(text)) <= set(secrets.secret_spans(text, WORDS)), text
    for text in ("a" * 200_000, "token" * 40_000, "AKIA" * 50_000, "token" + " " * 200_000, "password is " + "q" * 50_000):
        secrets.secret_spans(text, WORDS)


def test_guess_cost_is_the_least_over_all_segmentations():
    rng = random.Random(2)
    pieces = ["sun", "flower", "Sun", "5un", "2024", "aaaa", "qwerty", "x", "!", "31122024", "abab"]
    for _ in range(300):
        value = "".join(rng.choices(pieces, k=rng.randint(1, 4)))
        parts = list(secrets._segments(value, WORDS))

        @functools.cache
        def least(at):
            if at == len(value):
                return 0.0
            steps = [(end, cost) for start, end, cost in parts if start == at]
            return min(cost + least(end) for end, cost in [*steps, (at + 1, secrets._character_cost(value[at]))])

        assert math.isclose(secrets.guess_cost(value, WORDS), least(0)), value


def test_easy_parts_cost_little():
    def cost(value):
        return secrets.guess_cost(value, WORDS)

    for easy in ("sunflower", "5unfl0wer", "31.12.2024", "zzzzzzzzz", "qwertyuiop", "abcabcabc"):
        assert cost(easy) < 6 < cost("kV9#xT2!w"), easy
    assert cost("") == 0


def test_hard_values_are_reported_and_prose_is_left_alone(spark):
    rows = [
        (1, "The password is kV9#xT2!w, keep it."),
        (2, "A password is required here, and the secret ingredient is sunflower."),
        (3, 'Kennwort: "rT7-pQ4_zz1"'),
        (4, None),
        (4, ""),
        (None, "token = abcdefgh12"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS spans", "2 AS id")
    found = secrets.find_secrets(docs, WORDS).collect()
    texts = [[(s["kind"], row[1][s["start"] : s["end"]]) for s in r["spans"]] for r, row in zip(found, rows)]
    assert texts == [[("password", "kV9#xT2!w")], [], [("password", "rT7-pQ4_zz1")], [], [], [("assign", "token = abcdefgh12")]]
    assert secrets.find_secrets(docs.limit(0), WORDS).count() == 0


def test_query_reports_the_fixed_kinds_of_every_document(spark, small_dir):
    found = {r["doc_id"]: r for r in secrets.secrets_in_documents(spark, small_dir).collect()}
    docs = read_table(spark, small_dir, "documents").collect()
    assert len(found) == len(docs)
    for doc in docs:
        row, want = found[doc["doc_id"]], plain_base(doc["text"] or "")
        assert [row[f"n_{k}"] for k in secrets.BASE_KINDS] == [sum(s[0] == k for s in want) for k in secrets.BASE_KINDS]
        listed = ",".join(":".join(map(str, s)) for s in want)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_ranked_words_come_from_a_vocabulary_file():
    words = secrets.ranked_words(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert words["the"] < words["required"] < 5
