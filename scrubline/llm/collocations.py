"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again. Single words are
counted from the first shard on. A longer phrase is counted from the next shard on once the
phrase without its last word and the phrase without its first word have both reached the
threshold, and until every shard was scanned once since then. So lengths are counted together
instead of one after another, and every count covers the whole corpus exactly once.

Tasks learn which phrases have reached the threshold from a Bloom filter of fixed size. Where
it is wrong, or too full for a huge corpus, more phrases than needed are counted; no count
changes, because a phrase that once passes the filter always does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: A-Z become lower case, a tab a space, and every character that ends a piece a line feed.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9
)
SPACE, PIECE_END = 0x20, 0x0A
#: Bytes of text that a task counts at once, besides one text that has more.
CHUNK_BYTES = 16_000_000
COUNTS = "lang string, words int, phrase string, f bigint"


class PhraseFilter:
    """A Bloom filter over phrase hashes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The two bits that stand for each hash in a filter of ``size`` 64-bit words."""
        size = np.uint64(64 * size)
        return hashes % size, (hashes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(7)) % size

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in self.places(hashes, len(self.bits)):
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def _longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + following
    return mixed ^ (mixed >> np.uint64(32))


def _word_hashes(words: list[str], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _encoded(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """The words of all texts as numbers, with -1 between pieces, and the distinct words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    first = np.zeros(len(data) + 1, bool)
    first[offsets - offsets[0]] = True
    ends = (data == PIECE_END) | first[:-1]
    word = (data != PIECE_END) & (data != SPACE)
    opens = word & (first[:-1] | ~np.concatenate(([False], word[:-1])))
    letters = data[word]
    starts = np.cumsum(word, dtype=np.int32)[opens] - 1
    bounds = pa.py_buffer(np.append(starts, np.int32(len(letters))))
    found = pa.StringArray.from_buffers(len(starts), bounds, pa.py_buffer(letters)).dictionary_encode()
    piece = np.cumsum(ends, dtype=np.int32)[opens]
    new_piece = np.flatnonzero(piece[1:] != piece[:-1]) + 1
    return np.insert(found.indices.to_numpy(zero_copy_only=False), new_piece, -1).astype(np.int32), found.dictionary


def count_phrases(
    word: np.ndarray, spelled: pa.StringArray, own: np.ndarray, longest: int, words_too: bool, now: PhraseFilter, before: PhraseFilter
) -> Iterator[tuple[int, pa.StringArray, np.ndarray]]:
    """Length, phrases and counts of the phrases that are due in this scan.

    ``word`` and ``spelled`` are what ``_encoded`` returns, ``own`` the hashes of ``spelled``. Due are
    phrases whose two subphrases ``now`` holds, unless ``before`` held them already; and single words
    if ``words_too``.
    """
    if words_too:
        yield 1, spelled, np.bincount(word[word >= 0], minlength=len(spelled))
    known = np.append(now.holds(own), False)
    at = np.flatnonzero(known[word])
    hashes, old = own[word[at]], before.holds(own)[word[at]]
    for size in range(2, longest + 1):
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        old = old[follows] & old[follows + 1]
        at, hashes = at[follows], hashes[follows]
        due = at[~old]
        if len(due):
            code = word[due].astype(np.int64)
            for step in range(1, size):
                code, _ = pd.factorize(code << 32 | word[due + step])
            counts = np.bincount(code)
            example = np.empty(len(counts), np.int64)
            example[code] = due
            parts = (spelled.take(pa.array(word[example + step])) for step in range(size))
            yield size, pc.binary_join_element_wise(*parts, " "), counts
        if size < longest and len(at):
            hashes = _longer(hashes, own[word[at + size - 1]])
            frequent = now.holds(hashes)
            at, hashes, old = at[frequent], hashes[frequent], (old & before.holds(hashes))[frequent]


def _encoded_shards(docs: DataFrame, text_col: str, lang_col: str, shards: int) -> DataFrame:
    """All texts as numbered words, some texts of one language a row, written as ``shards`` folders."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                part = batch.filter(pc.equal(batch["lang"], lang))["text"].cast(pa.binary())
                sizes = np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64))
                at = 0
                while at < len(part):
                    upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES)))
                    texts = pa.array([text.translate(PLAIN) for text in part.slice(at, upto - at).to_pylist()], pa.binary())
                    word, spelled = _encoded(texts.cast(pa.string()))
                    own = _word_hashes(spelled.to_pylist(), lang)
                    lists = pa.ListArray.from_arrays(pa.array([0, len(spelled)], pa.int32()), spelled)
                    n, shard = (pa.array([x], pa.int64()) for x in (int((word >= 0).sum()), turn % shards))
                    columns = [pa.array([lang]), lists, pa.array([own.tobytes()]), pa.array([word.tobytes()]), n, shard]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "spelled", "own", "word", "n", "shard"])
                    at, turn = upto, turn + 1

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    path = new_work_path(docs.sparkSession, "phrase-shards")
    schema = "lang string, spelled array<string>, own binary, word binary, n bigint, shard bigint"
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _reached(frequent: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter words, and their bits, that the given phrases set; never more rows than the filter has words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                first, *more = _word_hashes(phrase.split(" "), lang).reshape(-1, 1)
                for word in more:
                    first = _longer(first, word)
                hashes.append(first[0])
            place = np.concatenate(PhraseFilter.places(np.array(hashes, np.uint64), size))
            bits = np.uint64(1) << (place & np.uint64(63))
            columns = [pa.array((place >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "bits"])

    found = frequent.select("lang", "phrase").mapInArrow(places, "place bigint, bits bigint")
    rows = found.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    return rows["place"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)


def frequent_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 5,
    least: int = 100,
    shards: int = 2,
    filter_bytes: int = 1 << 22,
) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``words``, ``phrase`` and ``f`` of all phrases with ``f >= least``, and ``lang`` and ``n``, all words.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and pieces into words at spaces and tabs;
    A-Z are lower-cased. A phrase is up to ``longest`` words that follow each other within a piece; all its
    occurrences count, overlaps too. A NULL or empty text has no words; a NULL language is ``und``. Repeated
    rows count each; no rows give no phrases. ``filter_bytes`` may grow with the corpus: a fuller filter
    costs time, not correctness.
    """
    spark = docs.sparkSession
    texts = _encoded_shards(docs, text_col, lang_col, shards)
    filters = [np.zeros(filter_bytes // 8, np.uint64)]
    tables: list[DataFrame] = []
    while len(tables) < shards or (filters[-1] != filters[-1 - shards]).any():
        turn = len(tables)
        now, before = PhraseFilter(filters[-1]), PhraseFilter(filters[max(0, turn - shards)])
        words_too = turn < shards

        def scan(batches: Iterator[pa.RecordBatch], now=now, before=before, words_too=words_too) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(len(batch)):
                    word, own = (np.frombuffer(batch[c][at].as_buffer(), kind) for c, kind in (("word", np.int32), ("own", np.uint64)))
                    spelled = batch["spelled"][at].values
                    for size, phrases, f in count_phrases(word, spelled, own, longest, words_too, now, before):
                        lang, words = pa.repeat(batch["lang"][at], len(f)), pa.repeat(pa.scalar(size, pa.int32()), len(f))
                        yield pa.RecordBatch.from_arrays([lang, words, phrases, pa.array(f)], ["lang", "words", "phrase", "f"])

        counted = texts.where(F.col("shard") == turn % shards).select("lang", "spelled", "own", "word").mapInArrow(scan, COUNTS)
        counted = counted.withColumn("since", F.lit(turn))
        if tables:
            counted = counted.unionByName(tables[-1].where(F.col("since") > turn - shards))
        path = new_work_path(spark, "phrase-counts")
        total = counted.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"), F.min("since").alias("since"))
        needed = (F.col("f") >= least) | (F.col("since") > turn + 1 - shards)
        total.where(needed).write.option("compression", "zstd").parquet(path)
        tables.append(spark.read.schema(f"{COUNTS}, since int").parquet(path))
        place, bits = _reached(tables[-1].where((F.col("f") >= least) & (F.col("words") < longest)), filter_bytes // 8)
        filters.append(filters[-1].copy())
        filters[-1][place] |= bits
    every = texts.groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    found = tables[0].where(F.col("f") >= least)
    for table in tables[1:]:
        found = found.unionByName(table.where(F.col("f") >= least))
    path = new_work_path(spark, "frequent-phrases")
    found.groupBy("lang", "words", "phrase").agg(F.max("f").alias("f")).write.parquet(path)
    return spark.read.parquet(path), every


def collocations(frequent: DataFrame, totals: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than chance has their parts meet.

    Takes what ``frequent_phrases`` returns. A phrase of two words or more with ``a`` occurrences is cut
    into a first part with ``l`` and a rest with ``r``, and scores floor(1000 a n / (l r)) at the cut where
    that is lowest (the earliest of equals). A phrase that never occurs outside a longer one is left out.
    """
    candidates = frequent.where("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"))
    parts = F.split("phrase", " ")

    def some(start, length):
        return F.array_join(F.slice(parts, start, length), " ")

    inner = candidates.where("words > 2").select(
        "lang", "a", F.explode(F.array(some(1, F.col("words") - 1), some(2, F.col("words") - 1))).alias("phrase")
    )
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ones = candidates.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    cuts = open_ones.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", some(1, F.col("cut")).alias("first"), some(F.col("cut") + 1, F.col("words")).alias("rest")
    )
    firsts = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rests = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    whole = "decimal(19,0)"
    score = f"(cast(1000 * a AS {whole}) * cast(n AS {whole})) div (cast(l AS {whole}) * cast(r AS {whole}))"
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    lowest = (
        scored.withColumn("score", F.expr(score))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
        .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = lowest.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``<base>/documents``."""
    return collocations(*frequent_phrases(read_table(spark, base, "documents")))
