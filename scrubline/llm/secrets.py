"""Secrets in texts: credentials with a fixed form, and passwords that would be hard to guess.

Assigned credentials, access keys and long hexadecimal strings are always reported. Further
values that follow words such as "password" may be prose ("password required") or a real
secret. They are told apart by what guessing them would cost: dynamic programming cuts a
value into words, dates, repeats, keyboard walks and single characters so that the guesses
multiply to the least number, and only values that cost enough are reported.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.spans import span_summary
from scrubline.sources.tables import read_table

#: Kinds with a fixed form, in the order in which spans with one start are listed; the other one follows.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "password")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: Words that announce a credential, in English, German, French and Spanish.
CONTEXT_WORDS = (
    "password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "api key", "api_key", "api-key", "apikey",
    "access key", "private key", "credentials", "bearer", "passwort", "kennwort", "mot de passe", "contraseña",
)
#: A credential word, then a sign or verb that assigns a value, or nothing but a space, then the value.
CONTEXT = re.compile(
    rf"(?i:(?<!\w)(?:{'|'.join(CONTEXT_WORDS)})(?!\w))[\"'`]?"
    r"(\x20{0,3}(?:->|=>|:=|[:=]|(?i:is|was|ist|lautet|est|es)(?=[\x20:])):?)?\x20{0,3}[\"'`(<]?([^\s\"'`<>]{6,})"
)
#: Guesses (as a power of ten) from which an assigned value, or one that just follows, is reported.
ASSIGNED_COST, BARE_COST = 6.0, 9.0

KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Characters written for letters.
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")
DATE = re.compile(
    r"(?:19|20)[0-9]{2}([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])"
    r"|(?:0[1-9]|[12][0-9]|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?[0-9]{2}"
    r"|(?:0[1-9]|1[0-2])([-/._]?)(?:0[1-9]|[12][0-9]|3[01])\3(?:19|20)?[0-9]{2}"
)
YEAR = re.compile(r"(?:19|20)[0-9]{2}")
DATE_COST, YEAR_COST = math.log10(3 * 366 * 200), math.log10(200)
REPEAT = re.compile(r"(.{1,8}?)\1+")
LONGEST_WORD = 20


def _neighbours() -> dict[str, frozenset[str]]:
    """The keys next to each key; every row is shifted by half a key against the one above."""
    place = {key: (2 * x + y, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
    return {
        key: frozenset(k for k, (a, b) in place.items() if k != key and abs(b - y) <= 1 and abs(a - x) <= 2 - abs(b - y))
        for key, (x, y) in place.items()
    }


NEXT_KEYS = _neighbours()


def ranked_words(path: str) -> dict[str, float]:
    """Words of three letters or more with the power of ten of their rank, from a vocabulary file.

    Each line of the file has a word or word part in base64 and its rank by frequency.
    """
    ranks: dict[str, float] = {}
    with open(path, "rb") as lines:
        for line in lines:
            token, rank = line.split()
            word = base64.b64decode(token).decode("utf-8", "ignore").strip().lower()
            if len(word) >= 3 and word.isalpha():
                ranks.setdefault(word, math.log10(int(rank) + 1))
    return ranks


def _character_cost(char: str) -> float:
    """Guesses for one character by brute force: digits, letters of one case, and all others."""
    return 1.0 if char.isdigit() else math.log10(26) if char.isalpha() else math.log10(33)


def _segments(value: str, words: dict[str, float]) -> Iterator[tuple[int, int, float]]:
    """Start, end and cost of every part of a value that is easier to guess than its characters."""
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(LOOKALIKES)
    for start in range(len(value)):
        for end in range(start + 3, min(start + LONGEST_WORD, len(value)) + 1):
            cost = words.get(plain[start:end])
            if cost is not None:
                written = value[start:end]
                swapped = sum(a != b for a, b in zip(lower[start:end], plain[start:end]))
                cases = 0 if written.islower() else 1 if written.isupper() or written[1:].islower() else len(written)
                yield start, end, cost + math.log10(2) * (swapped + cases)
        for form, cost in ((DATE, DATE_COST), (YEAR, YEAR_COST)):
            found = form.match(value, start)
            if found:
                yield start, found.end(), cost
    for found in REPEAT.finditer(value):
        if len(found[0]) >= 3:
            unit = found[1]
            cost = guess_cost(unit, words) if len(unit) > 1 else _character_cost(unit)
            yield found.start(), found.end(), cost + math.log10(len(found[0]) / len(unit))
    start = 0
    while start < len(value):
        end, turns, step = start + 1, 0, None
        while end < len(value) and lower[end] in NEXT_KEYS.get(lower[end - 1], ()):
            move = ord(lower[end]) - ord(lower[end - 1]) if lower[end].isdigit() else _direction(lower[end - 1], lower[end])
            turns += move != step
            step, end = move, end + 1
        if end - start >= 4:
            yield start, end, math.log10(47 * (end - start)) + turns * math.log10(6)
        start = max(end - 1, start + 1)


def _direction(key: str, following: str) -> tuple[bool, bool]:
    """Whether a step on the keyboard stays in its row, and whether it goes right or down."""
    row = {k: (y, x) for y, keys in enumerate(KEY_ROWS) for x, k in enumerate(keys)}
    return row[key][0] == row[following][0], row[following] > row[key]


def guess_cost(value: str, words: dict[str, float]) -> float:
    """The least power of ten of guesses that find ``value``, over all ways to cut it into parts."""
    parts: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _segments(value, words):
        parts.setdefault(start, []).append((end, cost))
    best = [0.0, *[math.inf] * len(value)]
    for start, char in enumerate(value):
        for end, cost in (*parts.get(start, ()), (start + 1, _character_cost(char))):
            best[end] = min(best[end], best[start] + cost)
    return best[-1]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Assigned credentials, access keys and hexadecimal strings: leftmost, without overlaps within a kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=_order)


def _order(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def secret_spans(text: str, words: dict[str, float]) -> list[tuple[str, int, int]]:
    """The spans of ``base_spans``, and values in a credential's context that are hard to guess.

    A value that follows without a sign or verb needs a digit or sign within it, too. Values that
    touch a fixed span are left out.
    """
    spans = base_spans(text)
    lower = text.lower()
    if not any(word in lower for word in CONTEXT_WORDS):
        return spans
    fixed, at = sorted((start, end) for _, start, end in spans), 0
    found = []
    for m in CONTEXT.finditer(text):
        value = m[2].rstrip(".,;:!?)]}")
        start, end = m.start(2), m.start(2) + len(value)
        while at < len(fixed) and fixed[at][1] <= start:
            at += 1
        if len(value) < 6 or (at < len(fixed) and fixed[at][0] < end):
            continue
        if (m[1] or not value.isalpha()) and guess_cost(value, words) >= (ASSIGNED_COST if m[1] else BARE_COST):
            found.append(("password", start, end))
    return sorted(spans + found, key=_order)


def find_secrets(docs: DataFrame, words: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end in code points, end exclusive) for every row of ``docs``.

    ``words`` are the easily guessed words with their cost, as ``ranked_words`` reads them. A NULL or
    empty text has no spans. Repeated rows and rows without an id are each reported; no rows give no
    rows. Other columns are not read.
    """

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text or "", words)])

    return docs.select(F.col(id_col).alias("id"), spans(F.col(text_col)).alias("spans"))


def secrets_in_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets in every text of ``<base>/documents``: counts and a digest of the fixed kinds, and all spans.

    ``vocabulary`` defaults to the multilingual ranked vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return span_summary(find_secrets(read_table(spark, base, "documents"), ranked_words(vocabulary)), BASE_KINDS)
