"""Licence notices in texts: winnowed fingerprints pick candidates, banded alignment confirms them.

Winnowing keeps the smallest hash of every few neighbouring character runs, so a text and a
template that share a long enough passage share a fingerprint. An inverted index leads from the
fingerprints to places in the templates. Only there are the words aligned, within a band around
the diagonal that the fingerprint suggests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.license_templates import TEMPLATES
from scrubline.llm.repeated_text import RollingHash
from scrubline.sources.tables import read_table

#: Letters and digits per fingerprint, and neighbouring ones of which the smallest is kept.
RUN, WINDOW = 12, 6
#: Words that the alignment may drift from the diagonal, at most; less for short templates.
BAND = 8
#: The share of a template's words that a text must hold in order.
COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")
#: From so many words on, a template is aligned only where many of its fingerprints agree on the place.
LONG = 200
#: What tells related licences apart, looked for in a notice's first words, as many as HEAD.
HEAD = 40
MARKS = {
    "nc": r"non\W?commercial|\bnc\b",
    "sa": r"share\W?alike|\bsa\b",
    "nd": r"no\W?deriv|\bnd\b",
    "lesser": r"\blesser\b|\blgpl",
    "library": r"\blibrary\W+general\b",
    "affero": r"\baffero\b|\bagpl",
} | {name: rf"\b{name}\b" for name in ("mit", "isc", "bsd", "apache", "mozilla")}
MARKS = {name: re.compile(pattern) for name, pattern in MARKS.items()}
VERSION = re.compile(
    r"(?:version|\bv|\bby|\bnc|\bsa|\bnd|attribution|commercial|alike|derivatives|derivs|gpl|public licen[sc]e)[\W_]*v?(\d+(?:\.\d+)*)"
)
NUMBER_END = re.compile(r"(?:\.?\d)*")
#: A byte's lower-case letter or digit; 0 for what fingerprints skip. Bytes beyond ASCII stay.
LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], dtype=np.uint8)


def winnow(text: str, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a whole text and the bytes at which they start."""
    letters = LETTERS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    places = np.flatnonzero(letters)
    hashes = rolling(letters[places], RUN)
    if len(hashes) < WINDOW:
        return hashes[:0], places[:0]
    low = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).min(1)
    kept = np.zeros(len(hashes), bool)
    for shift in range(WINDOW):
        kept[shift : shift + len(low)] |= hashes[shift : shift + len(low)] == low
    return hashes[kept], places[: len(hashes)][kept]


def _band(template: list[str]) -> int:
    return max(min(BAND, 1 + len(template) // 4), len(template) // LONG)


def marks(text: str) -> set[str]:
    """The version and the other words in a notice's beginning that only one of several related licences has."""
    text = text.lower()
    versions = {re.sub(r"(\.0)+$", "", v) for v in VERSION.findall(text)}
    return versions | {name for name, pattern in MARKS.items() if pattern.search(text)}


def _agreed(shifts: list[int], template: list[str]) -> list[int]:
    """The shifts at which many fingerprints of a long template agree, one for each copy in the text."""
    width, agreed = _band(template), []
    near = defaultdict(list)
    for shift in shifts:
        near[shift // width].append(shift)
    for at, count in Counter({at: len(x) for at, x in near.items()}).most_common():
        if count < len(template) // 50:
            break
        shift = sorted(near[at])[count // 2]
        if all(abs(shift - other) > len(template) // 2 for other in agreed):
            agreed.append(shift)
    return agreed


def align(words: list[str], template: list[str], shift: int) -> tuple[int, int, int]:
    """The most template words found in order, with word ``i`` of the template near word ``i + shift``.

    Returns that number and the first and last of the text's words used.
    """
    band = _band(template)
    row: dict[int, tuple[int, int, int]] = {}
    for i, wanted in enumerate(template):
        after: dict[int, tuple[int, int, int]] = {}
        best = (0, -1, -1)
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            found = row.get(j - 1, (0, -1, -1))
            if words[j] == wanted:
                count, first, _ = found
                found = (count + 1, first if count else j, j)
            best = max(best, row.get(j, (0, -1, -1)), found, key=lambda x: (x[0], x[1] if x[0] else -1, -x[2]))
            after[j] = best
        row = after or row
    return max(row.values(), key=lambda x: (x[0], x[1] - x[2]), default=(0, -1, -1))


class LicenseFinder:
    """The inverted index of the templates' fingerprints."""

    def __init__(self, templates: dict[str, str]):
        self.rolling = RollingHash()
        self.words = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        self.marks = {}
        for name, text in templates.items():
            spans = [m.span() for m in WORD.finditer(text)]
            self.marks[name] = marks(text[: spans[:HEAD][-1][1]])
            hashes, places = winnow(text, self.rolling)
            ends = np.array([len(text[:end].encode()) for _, end in spans])
            for value, at in zip(hashes.tolist(), np.searchsorted(ends, places, side="right").tolist()):
                self.index[value].append((name, at))
        self.known = np.array(sorted(self.index), dtype=np.uint64)

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Name, matched coverage, start and end (code points) of each notice; where several overlap, the best covered."""
        if not text:
            return []
        hashes, places = winnow(text, self.rolling)
        spot = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[spot] == hashes)
        if not len(hits):
            return []
        tokens = [(m[0].lower(), *m.span()) for m in WORD.finditer(text)]
        starts = np.array([start for _, start, _ in tokens])
        data = text.encode("utf-8", "surrogatepass")
        characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
        shifts: dict[str, list[int]] = defaultdict(list)
        for hit in hits.tolist():
            word = int(np.searchsorted(starts, characters[places[hit]], side="right")) - 1
            for name, at in self.index[int(hashes[hit])]:
                if len(self.words[name]) >= LONG or all(abs(word - at - other) > _band(self.words[name]) // 2 for other in shifts[name][-3:]):
                    shifts[name].append(word - at)
        words, found = [t[0] for t in tokens], []
        for name, places_found in shifts.items():
            template = self.words[name]
            for shift in _agreed(places_found, template) if len(template) >= LONG else places_found:
                count, first, last = align(words, template, shift)
                if count < COVERAGE * len(template):
                    continue
                head_end = tokens[min(last, first + HEAD - 1)][2]
                if marks(text[tokens[first][1] : NUMBER_END.match(text, head_end).end()]) == self.marks[name]:
                    found.append((count / len(template), count, name, tokens[first][1], tokens[last][2]))
        best: list[tuple[str, float, int, int]] = []
        for coverage, _, name, start, end in sorted(found, key=lambda x: (-x[0], -x[1], x[3], x[2])):
            if all(end <= s or e <= start for _, _, s, e in best):
                best.append((name, coverage, start, end))
        return sorted(best, key=lambda x: x[2:])


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and ``notices`` (license, coverage, start, end in code points) for every row of ``docs``.

    NULL and empty texts have none. Repeated rows and rows without an id each get a row; no rows give none.
    """
    kind = "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"

    def find(batches):
        finder = LicenseFinder(templates)
        for batch in batches:
            notices = [[dict(zip(("license", "coverage", "start", "end"), n)) for n in finder.find(t)] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "notices": notices})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(find, f"id {rows.schema['id'].dataType.simpleString()}, notices {kind}")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in ``<base>/documents``, one row each, with matched coverage and place."""
    found = find_licenses(read_table(spark, base, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.inline("notices"))
