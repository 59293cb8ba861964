"""Near-copies of documents by SimHash fingerprints, joined over a binary trie.

A fingerprint has 64 bits; texts that share most of their shingles differ in few
of them. The fingerprints form a binary trie, bit by bit from the top. The join
walks pairs of trie nodes together, adds up the bits in which their paths differ,
and leaves a pair as soon as it exceeds the number of bits allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.components import local_roots
from scrubline.operators.graph import connected_components
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: The trie's top levels, which decide the task that handles a pair of nodes.
TOP_BITS = 16
#: Pairs of nodes with so few pairs of fingerprints below them are compared directly.
FEW_PAIRS = 64
#: Rows that a task holds at once, besides one pair of nodes that has more.
CHUNK_ROWS = 500_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text, as a signed 64-bit number.

    A-Z are lower-cased, words are what ASCII white space separates, and each run of
    ``shingle_words`` words (a shorter text: all its words) casts one vote per bit with
    its XXH64. A bit is set if more than half the votes are. No words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    votes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), dtype=np.uint64)
    totals = np.zeros(64, dtype=np.int64)
    for at in range(0, len(votes), 1 << 16):
        part = votes[at : at + (1 << 16)].astype(">u8").view(np.uint8)
        totals += np.add.reduce(np.unpackbits(part).reshape(-1, 64), 0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(votes)).view(">i8")[0])


def fingerprint_of(text: Column, shingle_words: int = 3) -> Column:
    """A column with the fingerprint (bigint) of a text column."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _node_pairs(max_bits: int):
    """Each trie's bit rotation, and the path differences of the top nodes to be paired.

    Two fingerprints within ``max_bits`` differ in at most half of those bits in their upper
    half, or in fewer than the rest in their lower half. So one trie reads the bits from the
    top and one from the middle, and each pairs only top nodes that differ in that few bits.
    """
    for turn, budget in ((0, max_bits // 2), (32, max_bits - max_bits // 2 - 1)):
        for k in range(budget + 1):
            for bits in combinations(range(TOP_BITS), k):
                yield turn, sum(1 << b for b in bits)


def _linked(values: np.ndarray, pairs: tuple[np.ndarray, ...], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the values within ``max_bits`` of each other, found by a walk over pairs of trie nodes.

    A node is a range of sorted values that share their upper bits. ``pairs`` has those to start with:
    each one's first range (start, end), second range, and the bits in which their paths differ.
    """
    found_a, found_b = [], []
    a, a_end, b, b_end, differ = pairs
    for bit in range(63 - TOP_BITS, -2, -1):
        few = ((a_end - a) * (b_end - b) <= FEW_PAIRS) | (bit < 0)
        if few.any():
            rows = (a_end - a)[few]
            left = np.repeat(a[few] - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
            first, width = np.repeat(b[few], rows), np.repeat((b_end - b)[few], rows)
            for at in range(0, len(left), CHUNK_ROWS):
                part = slice(at, at + CHUNK_ROWS)
                wide = width[part]
                i = np.repeat(left[part], wide)
                j = np.repeat(first[part] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
                near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
                found_a.append(i[near])
                found_b.append(j[near])
        a, a_end, b, b_end, differ = (x[~few] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            break
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)))
        a_mid, b_mid = a_end - ones[a_end] + ones[a], b_end - ones[b_end] + ones[b]
        same = a == b
        steps = (
            (a, a_mid, b, b_mid, differ, np.ones(len(a), bool)),
            (a_mid, a_end, b_mid, b_end, differ, np.ones(len(a), bool)),
            (a, a_mid, b_mid, b_end, differ + 1, np.ones(len(a), bool)),
            (a_mid, a_end, b, b_mid, differ + 1, ~same),
        )
        a, a_end, b, b_end, differ, used = (np.concatenate(x) for x in zip(*steps))
        keep = used & (differ <= max_bits) & (a < a_end) & (b < b_end)
        a, a_end, b, b_end, differ = (x[keep] for x in (a, a_end, b, b_end, differ))
    return np.concatenate([*found_a, np.empty(0, np.int64)]), np.concatenate([*found_b, np.empty(0, np.int64)])


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one bigint column without repeats. A task returns one link per
    fingerprint and pair of top nodes, which connects the same fingerprints as all pairs would.
    """
    value = F.col(fingerprints.columns[0])
    rotated = {0: value, 32: F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))}
    node = {turn: F.shiftrightunsigned(x, 64 - TOP_BITS) for turn, x in rotated.items()}
    dealt = fingerprints.select(
        F.explode(
            F.array(
                *(
                    F.struct(
                        F.lit(turn).alias("turn"),
                        F.least(node[turn], node[turn].bitwiseXOR(F.lit(mask))).alias("node"),
                        F.lit(mask).alias("mask"),
                        rotated[turn].alias("value"),
                    )
                    for turn, mask in _node_pairs(max_bits)
                )
            )
        ).alias("at")
    ).select("at.*")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            turn, at, mask = (rows[c].to_numpy().astype(np.int64) for c in ("turn", "node", "mask"))
            values = rows["value"].to_numpy().astype(np.int64).view(np.uint64)
            group = (turn << 40) | (at << TOP_BITS) | mask
            order = np.lexsort((values, group))
            group, mask, turn, values = group[order], mask[order], turn[order], values[order]
            start = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            end = np.append(start[1:], len(values))
            upper = np.concatenate(([0], np.cumsum((values >> np.uint64(64 - TOP_BITS)).astype(np.int64) != at[order])))
            middle = end - upper[end] + upper[start]
            one = mask[start] == 0
            pairs = (start, middle, np.where(one, start, middle), end, np.bitwise_count(mask[start]).astype(np.int64))
            a, b = _linked(values, pairs, max_bits)
            if len(a):
                root = local_roots(len(values), a, b)
                a = np.flatnonzero(root != np.arange(len(values)))
                b = root[a]
            back = np.where(turn == 32, (values << np.uint64(32)) | (values >> np.uint64(32)), values).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(back[a]), pa.array(back[b])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = pa.Table.from_batches(held)
                keys = [rows[c].to_numpy() for c in ("turn", "node", "mask")]
                ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))
                if len(ends):
                    yield links(rows.slice(0, ends[-1] + 1))
                    held = rows.slice(ends[-1] + 1).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    keys = ("turn", "node", "mask")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "a bigint, b bigint")


def group_by_fingerprint(marked: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component``, the smallest ``id`` that a row reaches over fingerprints within ``max_bits``, and ``root``.

    ``root`` is one of the group's fingerprints; it tells groups apart even where ids repeat or are
    missing. ``marked`` has ``id`` and ``fingerprint`` and is read more than once. Rows with one
    fingerprint are one node of the graph, so copies cost nothing beyond an aggregation.
    """
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    groups = connected_components(linked_fingerprints(nodes.select("fingerprint"), max_bits)).checkpoint()
    linked = nodes.join(groups, nodes["fingerprint"] == groups["node"]).select("node", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = groups.join(smallest, "component").select("node", "component", "smallest")
    nodes = nodes.join(linked, nodes["fingerprint"] == linked["node"], "left").select(
        "fingerprint",
        F.coalesce("component", "fingerprint").alias("root"),
        F.coalesce("smallest", "first_id").alias("component"),
    )
    return marked.join(nodes, "fingerprint")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id``, ``fingerprint`` (bigint) and ``component`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits; ``component``
    is the smallest id reachable. NULL and empty texts have fingerprint 0 and link like any
    other. Repeated rows each get a row. Rows without an id belong to a group but never name
    it, unless the whole group has none. No rows give no rows; other columns are not read.
    """
    path = new_work_path(docs.sparkSession, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle_words).alias("fingerprint")).write.parquet(path)
    return group_by_fingerprint(docs.sparkSession.read.parquet(path), max_bits).select("id", "fingerprint", "component")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row left of each group of near-copies: the one with the smallest id.

    Groups are those of ``simhash_components``. Rows that repeat an id, or have none, are told
    apart by a row number, so exactly one of each group stays. All columns stay, whatever their names.
    """
    path = new_work_path(docs.sparkSession, "fingerprinted")
    docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row_number"),
        fingerprint_of(F.col(text_col), shingle_words).alias("fingerprint"),
    ).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    grouped = group_by_fingerprint(marked.select("id", "row_number", "fingerprint"), max_bits)
    order = F.struct(F.col("id").isNull(), "id", "row_number")
    kept = grouped.groupBy("root").agg(F.min(order)["row_number"].alias("row_number"))
    return marked.join(kept.select("row_number"), "row_number", "left_semi").select("row.*")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-copies of every document of ``<base>/documents``."""
    found = simhash_components(read_table(spark, base, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
