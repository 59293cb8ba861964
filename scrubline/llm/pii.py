"""Personal data in texts: fixed patterns, and further spans that weak labelers agree on.

Emails, IP addresses, card and phone numbers with a fixed form are always reported.
Beyond these, loose patterns propose candidates such as names, local phone numbers or
spelled-out emails. Four labelers vote on every candidate: its form, a gazetteer, the
words before it, and its edges. Expectation-maximisation over the counts of all vote
patterns in the corpus estimates how reliable each labeler is, and its probabilities
train a logistic classifier that decides which candidates are reported.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.spans import span_summary
from scrubline.sources.tables import read_table

#: Kinds with a fixed form, in the order in which spans with one start are listed; the others follow.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "local_phone", "spelled_email", "national_id", "iban")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose forms of the further kinds; each needs support from other labelers.
TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Signed|Contact|Author|Sincerely|Regards|Herr|Frau|Madame|Monsieur|Señor|Señora"
GIVEN, FAMILY = (rf"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+{more}" for more in ("", r"(?:-[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)?"))
NAME = re.compile(rf"\b(?!(?:{TITLES})\b){GIVEN} (?:[A-Z]\. )?{FAMILY}")
LOOSE = {
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
}
SPELLED_EMAIL = re.compile(r"(?<![\w.])[\w.-]{1,64} ?[(\[] ?at ?[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]{1,63}){1,4}")

#: Common first names in English, German, French and Spanish.
FIRST_NAMES = frozenset(
    """Alexander Alice Ana Andrea Andrew Angela Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Charlotte
    Christian Christina Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Fernando Francisco Franz Frank
    Friedrich George Hans Heinrich Helen Helmut Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jorge
    Joseph Juan Julia Karen Karl Katharina Klaus Laura Linda Lisa Louis Lucia Luis Manuel Margaret Maria Marie Mark
    Martin Mary Matthias Michael Miguel Monika Nicolas Oliver Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre
    Rafael Richard Robert Rosa Sabine Sandra Sarah Sofia Sophie Stefan Stephen Susan Thomas Ursula Victoria William
    Wolfgang""".split()
)
#: Words that announce personal data, and words that announce other numbers or titles.
CUES = {
    "email": "email e-mail mail contact write reach",
    "ip": "ip host address server client",
    "card": "card visa mastercard credit payment karte carte tarjeta",
    "phone": "phone tel telephone call fax mobile telefon téléphone teléfono cell",
    "name": "mr mrs ms dr prof name contact dear sincerely regards signed author herr frau madame monsieur señor señora",
    "national_id": "ssn social security id insurance",
    "iban": "iban account bank konto compte cuenta",
}
CUES |= {"local_phone": CUES["phone"], "spelled_email": CUES["email"]}
CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
OTHER_CUES = frozenset("version release order invoice isbn issn item part serial section chapter figure street".split())
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, card and phone numbers: leftmost and without overlaps within a kind.

    Start and end are code points. Time grows with the text's length, whatever the text.
    """
    spans = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=_order)


def _order(span: tuple) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for m in NAME.finditer(text):
        yield "name", *m.span()
    if DIGIT.search(text):
        for kind, form in LOOSE.items():
            for m in form.finditer(text):
                yield kind, *m.span()
    if "at)" in text or "at ]" in text or "at]" in text or "at )" in text:
        for m in SPELLED_EMAIL.finditer(text):
            yield "spelled_email", *m.span()


def _votes(text: str, kind: str, start: int, end: int) -> str:
    """The labelers' votes on a span: + personal data, - not, ? no opinion. Form, gazetteer, context, edges."""
    span = text[start:end]
    form = "+" if kind in BASE_KINDS or kind in ("iban", "spelled_email") else "?"
    if kind == "name":
        known = "+" if span.split()[0] in FIRST_NAMES else "-"
    elif kind == "card":
        known = "+" if span[0] in "3456" else "-"
    else:
        known = "?"
    before = [w.lower() for w in WORD.findall(text[max(0, start - 40) : start])[-3:]]
    context = "+" if CUE_WORDS[kind].intersection(before) else "-" if OTHER_CUES.intersection(before) else "?"
    joined = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return form + known + context + ("-" if joined else "+")


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Every span that may be personal data: kind, start, end and vote pattern.

    Loose candidates that touch a fixed one are left out, as are names that neither the
    gazetteer nor the context supports.
    """
    fixed = base_spans(text)
    found = [(*span, f"{span[0]}{_votes(text, *span)}") for span in fixed]
    fixed = deque(sorted((start, end) for _, start, end in fixed))
    for kind, start, end in sorted(_loose_spans(text), key=_order):
        while fixed and fixed[0][1] <= start:
            fixed.popleft()
        votes = _votes(text, kind, start, end)
        if "+" in votes[:3] and not (fixed and fixed[0][0] < end):
            found.append((kind, start, end, kind + votes))
    return found


def learn_patterns(counts: dict[str, int], rounds: int = 50) -> set[str]:
    """The vote patterns whose spans are personal data, from how often each occurs in the corpus.

    Expectation-maximisation fits each labeler's votes on true and false spans, starting from
    labelers that are mostly right and holding that as a weak prior. Its probabilities are the
    soft labels of a logistic classifier on kind and votes, which makes the decision.
    """
    if not counts:
        return set()
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    votes = np.array([["+-?".index(v) for v in p[-4:]] for p in patterns])
    prior = 20 * np.array([[0.1, 0.3, 0.6], [0.5, 0.1, 0.4]])  # false and true spans; +, - and ?
    chance = np.repeat((prior / prior.sum(1, keepdims=True))[None], votes.shape[1], axis=0)
    share = 0.5
    for _ in range(rounds):
        seen = np.log(chance[np.arange(votes.shape[1])[:, None], :, votes.T]).sum(0)
        odds = seen[:, 1] - seen[:, 0] + np.log(share / (1 - share))
        true = 1 / (1 + np.exp(-odds))
        share = (1 + weight @ true) / (2 + weight.sum())
        for labeler in range(votes.shape[1]):
            for side, part in enumerate((1 - true, true)):
                mass = prior[side] + np.bincount(votes[:, labeler], weight * part, minlength=3)
                chance[labeler, side] = mass / mass.sum()
    kinds = np.array([[p[:-4] == kind for kind in KINDS] for p in patterns], dtype=float)
    x = np.hstack([kinds, *(votes == v for v in (0, 1))]).astype(float)
    theta = np.zeros(x.shape[1])
    scale = np.log1p(weight)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (scale * (true - p)) - 0.1 * theta
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(theta))
        theta += np.linalg.solve(curve, slope)
    return {pattern for pattern, score in zip(patterns, x @ theta) if score > 0}


def fit_patterns(docs: DataFrame, text_col: str = "text") -> set[str]:
    """``learn_patterns`` over all candidates of all texts; their patterns are at most a few hundred."""

    @F.pandas_udf("array<string>")
    def patterns(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [c[3] for c in candidates(text or "")])

    found = docs.select(F.explode(patterns(F.col(text_col))).alias("pattern"))
    return learn_patterns(dict(found.groupBy("pattern").count().collect()))


def spans_of(text: str | None, accepted: set[str]) -> list[tuple[str, int, int]]:
    """All reported spans of a text: the fixed kinds, and candidates with an accepted vote pattern."""
    found = (c for c in candidates(text or "") if c[0] in BASE_KINDS or c[3] in accepted)
    return sorted((c[:3] for c in found), key=_order)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end in code points, end exclusive) for every row of ``docs``.

    A NULL or empty text has no spans. Repeated rows and rows without an id are each reported;
    no rows give no rows. Other columns are not read. The texts are read twice, once to learn.
    """
    accepted = fit_patterns(docs, text_col)

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in spans_of(text, accepted)])

    return docs.select(F.col(id_col).alias("id"), spans(F.col(text_col)).alias("spans"))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in its text replaced by its kind in brackets, such as ``[EMAIL]``.

    All rows and other columns stay as they are; NULL and empty texts too.
    """
    accepted = fit_patterns(docs, text_col)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redact(text, spans_of(text, accepted)))

    return docs.withColumn(text_col, redacted(F.col(text_col)))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every text of ``<base>/documents``: counts and a digest of the fixed kinds, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents"))
    return span_summary(found, BASE_KINDS)
