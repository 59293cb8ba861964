"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote, so a lost run can go on from the last
written folder: low-quality documents go, one of each group of near-copies stays,
passages that repeat across documents go, personal data is masked, and the rest is
packed into sequences of 4,096 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import packing, pii, quality, repeated_text, simhash
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table


#: A passage of over 50 short words has at least so many bytes.
PASSAGE_BYTES = 250


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the input has it, after a change of ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    scored = quality.with_quality(whole, quality.fit_quality(spark, docs, sf_dir), score_col="quality")
    return scored.where(F.col("quality") >= quality.KEEP_FROM).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage that occurs more than once and is long enough to hold over 50 words."""
    return _with_length(repeated_text.drop_repeats(docs, length=PASSAGE_BYTES))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers and other personal data by their kind."""
    return _with_length(pii.redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into the pieces of full training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
