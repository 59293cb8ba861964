"""Packing of tokenised documents into training sequences of one length.

The documents are laid end to end and cut every ``length`` tokens, so only the last
sequence is padded. Where a document starts in that line comes from two prefix sums:
one inside each partition, while it is tokenised, and one over the partitions' totals.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.word_tokens import word_encoder
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
PIECES = ("start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "continues")


def tokenised(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write and read back ``id``, ``ids`` (little-endian 32-bit), ``part`` and its tokens up to (``at``) and with this row (``upto``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(vocabulary), struct.pack("<I", end_id)
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [encoder.encode(text or "") + end for text in rows["text"].to_pylist()]
                sums = [*accumulate((len(x) // 4 for x in ids), initial=at)]
                numbers = (pa.array(x, pa.int64()) for x in ([part] * len(ids), sums[:-1], sums[1:]))
                at = sums[-1]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(ids, pa.binary()), *numbers], ["id", "ids", "part", "at", "upto"]
                )

    path = new_work_path(docs.sparkSession, "tokens")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    encoded = narrow.mapInArrow(encode, f"id {kind}, ids binary, part bigint, at bigint, upto bigint")
    encoded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """The pieces into which the documents are cut, each with its token ids and its place in a sequence.

    A document is its text's ids in the ``tokenizers`` file ``vocabulary``, then ``end_id``; a NULL
    or empty text is that id alone. ``start`` counts the document's ids before the piece, ``offset``
    the sequence's. ``continues`` marks the boundary records: pieces whose document goes on in the
    next sequence. Every row is packed, repeated rows and rows without an id too; no rows give no
    pieces. Other columns are not read. One number per partition is sent to every task.
    """
    tokens = tokenised(docs, id_col, text_col, vocabulary, end_id)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.max("upto").alias("total"))
    before = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").select(
        "id", "ids", (F.col("before") + F.col("at")).alias("place"), F.expr("octet_length(ids) div 4").alias("count")
    )

    place, count = F.col("place"), F.col("count")

    def piece(sequence: Column) -> Column:
        """The document's part in one sequence."""
        start = F.greatest(sequence * length - place, F.lit(0))
        end = F.least((sequence + 1) * length - place, count)
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
        values = (start, end - start, ids, count, sequence, place + start - sequence * length, end < count)
        return F.struct(*(value.alias(name) for name, value in zip(PIECES, values)))

    sequences = F.sequence(F.expr(f"place div {length}"), F.expr(f"(place + count - 1) div {length}"))
    return placed.select("id", F.inline(F.transform(sequences, piece)))


def packed_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of ``<base>/documents`` lies in sequences of 4,096 tokens, with a checksum of its ids.

    ``vocabulary`` defaults to the word-level BPE file in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, base, "documents"), vocabulary)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "continues",
    )
