"""Removal of long strings that occur more than once in a corpus, to the byte.

A byte goes if it lies in any string of ``length`` bytes that also starts elsewhere.
Sorting all suffixes of a corpus would show those strings next to each other, but
moves hundreds of bytes for every byte of text. So each string is represented by the
smallest hash among its shorter substrings: equal strings have equal ones, and strings
whose smallest hash occurs once in the corpus can't repeat. Neighbouring strings mostly
share it, so stretches of text, not single strings, are sent to where they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: A string's representative is one of its substrings of this share of its length.
SUBSTRING_SHARE = 0.25
RANGES = "array<struct<start: bigint, end: bigint>>"
RUN = ("first", "upto", "low", "times")
#: Bytes of text that a task compares at once, besides one representative that has more.
CHUNK_BYTES = 4_000_000
#: Strings with one representative that a task compares; those of a commoner one are dealt out by their own hash.
TASK_STRINGS = 500_000
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


class RollingHash:
    """64-bit polynomial hashes of all substrings of one length."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) < length:
            return np.empty(0, np.uint64)
        if len(data) > len(self.powers):
            size = 2 * len(data)
            self.powers = np.cumprod(np.full(size, FACTOR, np.uint64))
            self.inverses = np.cumprod(np.full(size, pow(FACTOR, -1, 2**64), np.uint64))
        sums = np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)])
        hashes = sums[length - 1 :].copy()
        hashes[1:] -= sums[:-length]
        hashes *= self.inverses[: len(hashes)]
        hashes ^= hashes >> np.uint64(31)
        return hashes * np.uint64(0xD6E8FEB86659FD93)


def smallest_hashes(data: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their smallest substring hash.

    Returns each run's first start, its end, that hash, and how often the hash occurs in the run's
    text: a string may repeat within a run.
    """
    part = max(1, int(length * SUBSTRING_SHARE))
    hashes, width = rolling(data, part), 1
    low = hashes
    want = length - part + 1
    if len(low) < want:
        return (np.empty(0, np.int64),) * 4
    while 2 * width <= want:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < want:
        low = np.minimum(low[: width - want], low[want - width :])
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    upto, low = np.append(first[1:], len(low)), low[first]
    times = [np.count_nonzero(hashes[a : b + want - 1] == x) for a, b, x in zip(first.tolist(), upto.tolist(), low)]
    return first, upto, low.view(np.int64), np.array(times)


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """One row per text: its key and its runs of starts by smallest hash."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash()
        for batch in batches:
            runs = [smallest_hashes(np.frombuffer(data, np.uint8), length, rolling) for data in batch["data"]]
            yield pd.DataFrame({"key": batch["key"]} | {name: [r[i] for r in runs] for i, name in enumerate(RUN)})

    return texts.mapInPandas(find, "key binary, " + ", ".join(f"{name} array<bigint>" for name in RUN))


def _strings(rows: pa.Table | pa.RecordBatch, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """For every string of the stretches: its row, its place in that stretch and its hash."""
    sizes = pa.compute.binary_length(rows["data"]).to_numpy().astype(np.int64)
    hashes = rolling(np.frombuffer(b"".join(rows["data"].to_pylist()), np.uint8), length)
    windows = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    return row, at, hashes[np.repeat(np.cumsum(sizes) - sizes, windows) + at]


def _repeated_ranges(stretches: DataFrame, length: int) -> DataFrame:
    """``key``, ``start`` and ``end`` of the bytes covered by repeated strings, stretch by stretch."""

    def compare(rows: pa.Table, rolling: RollingHash) -> pa.RecordBatch:
        row, at, hashes = _strings(rows, length, rolling)
        low = rows["low"].to_numpy()[row]
        order = np.argsort(hashes, kind="stable")
        same = (hashes[order][1:] == hashes[order][:-1]) & (low[order][1:] == low[order][:-1])
        twice = np.zeros(len(row), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        follows = np.concatenate(([False], twice[:-1] & (row[1:] == row[:-1])))
        leads = np.concatenate((twice[1:] & (row[1:] == row[:-1]), [False]))
        begin, last = np.flatnonzero(twice & ~follows), np.flatnonzero(twice & ~leads)
        base = rows["first"].to_numpy()
        start, end = base[row[begin]] + at[begin], base[row[last]] + at[last] + length
        keys = rows["key"].combine_chunks().take(pa.array(row[begin]))
        return pa.RecordBatch.from_arrays([keys, pa.array(start), pa.array(end)], ["key", "start", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, held, size = RollingHash(), [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                rows = pa.Table.from_batches(held)
                low = rows["low"].to_numpy()
                ends = np.flatnonzero(low[1:] != low[:-1]) + 1
                if len(ends):
                    yield compare(rows.slice(0, ends[-1]), rolling)
                    held = rows.slice(ends[-1]).to_batches()
                    size = sum(batch.nbytes for batch in held)
        if held:
            yield compare(pa.Table.from_batches(held), rolling)

    dealt = stretches.repartition("low").sortWithinPartitions("low")
    return dealt.mapInArrow(find, "key binary, start bigint, end bigint")


def _common_ranges(stretches: DataFrame, length: int) -> DataFrame:
    """What ``_repeated_ranges`` gives, string by string, however many stretches share a representative.

    Strings are counted by their hash, first within each task, so a passage that most texts hold is
    never gathered in one place.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                row, at, hashes = _strings(rows, length, rolling)
                key, low = (rows[name].take(pa.array(row)) for name in ("key", "low"))
                start = pa.array(rows["first"].to_numpy()[row] + at)
                yield pa.RecordBatch.from_arrays([key, low, start, pa.array(hashes.view(np.int64))], ["key", "low", "start", "hash"])

    strings = stretches.mapInArrow(find, "key binary, low bigint, start bigint, hash bigint")
    path = new_work_path(stretches.sparkSession, "repeated-strings")
    strings.groupBy("low", "hash").count().where("count > 1").select("low", "hash").write.parquet(path)
    repeated = strings.join(stretches.sparkSession.read.parquet(path), ["low", "hash"])
    return repeated.select("key", "start", (F.col("start") + length).alias("end"))


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def repeated_bytes(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """For each text with repeated strings its ``key``, the byte ranges ``kept`` (no end: to the last) and ``n_spans`` removed."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(_text_key(text).alias("key"), text.alias("data")).where(F.octet_length("data") >= length)
    path = new_work_path(spark, "stretches")
    found = _stretches(rows, length)
    found.groupBy("key").agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in RUN)).write.parquet(path)
    texts = spark.read.parquet(path)
    runs = texts.select("key", F.explode(F.arrays_zip(*RUN)).alias("run")).select("key", "run.*")
    common = F.sum(F.col("upto") - F.col("first")) > TASK_STRINGS
    shared = runs.groupBy("low").agg(F.sum("times").alias("times"), common.alias("common")).where("times > 1").drop("times")
    wanted = runs.join(shared, "low").groupBy("key").agg(F.collect_list(F.struct("first", "upto", "low", "common")).alias("runs"))
    sent = rows.groupBy("key").agg(F.first("data").alias("data")).join(wanted, "key").select("key", "data", F.explode("runs").alias("run"))
    cut = F.expr(f"substring(data, int(run.first) + 1, int(run.upto - run.first) + {length - 1})")
    path = new_work_path(spark, "shared-stretches")
    sent.select("key", "run.low", "run.first", "run.common", cut.alias("data")).write.parquet(path)
    stretches = spark.read.parquet(path)
    usual, common = (stretches.where(F.col("common") == is_common).drop("common") for is_common in (False, True))
    ranges = _repeated_ranges(usual, length).unionByName(_common_ranges(common, length)).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("gone"))

    def left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for gone in batch["gone"]:
                edges = [0]
                for start, end in sorted((r["start"], r["end"]) for r in gone):
                    if start <= edges[-1] and len(edges) > 1:
                        edges[-1] = max(edges[-1], end)
                    else:
                        edges += [start, end]
                kept.append([{"start": a, "end": b} for a, b in zip(edges[::2], [*edges[1::2], None])])
            yield pd.DataFrame({"key": batch["key"], "kept": kept, "n_spans": [len(k) - 1 for k in kept]})

    left = ranges.mapInPandas(left_over, f"key binary, kept {RANGES}, n_spans bigint")
    whole = texts.where("copies > 1").select("key", F.expr(f"cast(array() AS {RANGES})").alias("kept"), F.lit(1).alias("n_spans"))
    return left.join(whole, "key", "left_anti").unionByName(whole)


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_bytes``, ``kept_bytes`` and ``n_spans`` (maximal runs removed).

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in the same text
    or another, is removed; strings are judged on the input. NULL texts are empty. Repeated rows repeat
    each other's text. Every row gets one; no rows give none.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.struct("*").alias("row"), text.alias("data"), _text_key(text).alias("key"))
    size = F.octet_length("data")
    part = "substring(data, int(r.start) + 1, int(coalesce(r.end, octet_length(data)) - r.start))"
    left = F.expr(f"aggregate(kept, cast('' AS binary), (left, r) -> concat(left, {part}))")
    return rows.join(repeated_bytes(docs, text_col, length), "key", "left").select(
        "row",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        F.when(F.col("kept").isNull(), F.col("data")).otherwise(left).alias("kept_bytes"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
    )


def repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every text of ``<base>/documents`` without strings of 400 bytes that repeat."""
    found = without_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def drop_repeats(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``docs`` without the bytes that ``without_repeats`` removes; all rows and columns stay.

    Where a cut splits a character, its other bytes go too, as do replacement characters (U+FFFD)
    of a text that is cut. Texts without repeats, NULL ones included, stay as they are.
    """
    left = F.expr("replace(make_valid_utf8(cast(kept_bytes AS string)), '\\ufffd', '')")
    found = without_repeats(docs, text_col, length)
    text = F.when(F.col("n_spans") > 0, left).otherwise(F.col("row")[text_col])
    return found.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
