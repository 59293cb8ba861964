"""Text quality by the votes of similar labelled documents in a latent-semantic space.

A document is a vector of hashed byte trigrams, weighted by how rare they are in the
corpus, beside a few measures of its form. A truncated singular value decomposition of
the labelled vectors gives the latent space. Every document is compared with every
labelled one there, in blocks, and its nearest neighbours vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

TRIGRAM_BUCKETS = 2048
LATENT_DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled rows that are broadcast, at most: some 200 bytes each in the latent space.
LABELLED_ROWS = 4000
#: How much the measures of form count beside the trigrams.
FORM_WEIGHT = 2.0


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of byte trigrams occurs in a whole text, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(TRIGRAM_BUCKETS)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BUCKETS.bit_length() + 1)
    return np.bincount(buckets, minlength=TRIGRAM_BUCKETS)


def form_measures(text: str | None) -> list[float]:
    """Measures between 0 and 1 of a text's form; the first is always 1, so empty texts are alike."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    kinds = np.bincount(data, minlength=256) / max(1, len(data))
    words = text.split()
    count = max(1, len(words))
    capitals = kinds[65:91].sum()
    plain_marks = kinds[[44, 46]].sum()
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum() - plain_marks
    return [
        1.0,
        capitals / max(0.01, capitals + kinds[97:123].sum()),
        min(1.0, 5 * marks),
        min(1.0, 5 * kinds[48:58].sum()),
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count,
        min(1.0, len(text) / count / 20),
        1 / (1 + len(words)),
    ]


def document_vector(text: str | None, rarity: np.ndarray) -> np.ndarray:
    """Trigrams by logarithmic frequency and rarity, scaled to length 1, then the measures of form."""
    terms = np.log1p(trigram_counts(text)) * rarity
    return np.concatenate((terms / max(1e-9, np.linalg.norm(terms)), FORM_WEIGHT * np.array(form_measures(text)))).astype("f4")


def trigram_rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency of each trigram bucket over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, rows = np.zeros(TRIGRAM_BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                holding += trigram_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"bucket": np.arange(-1, TRIGRAM_BUCKETS), "rows": [rows, *holding]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, rows bigint")
    held = dict(counts.groupBy("bucket").agg(F.sum("rows")).collect())
    return np.log((1 + held.get(-1, 0)) / (1 + np.array([held.get(b, 0) for b in range(TRIGRAM_BUCKETS)])))


class NeighbourVote:
    """Labelled documents in the latent space, and the vote of those nearest to a new one."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, rarity: np.ndarray):
        self.rarity = rarity
        probe = np.random.default_rng(0).standard_normal((vectors.shape[1], LATENT_DIMENSIONS + 16))
        for _ in range(4):
            probe, _ = np.linalg.qr(vectors.T @ (vectors @ probe))
        _, _, axes = np.linalg.svd(vectors @ probe, full_matrices=False)
        self.axes = (probe @ axes[:LATENT_DIMENSIONS].T).astype("f4")
        self.labelled, self.labels = self.place(vectors), labels.astype("f8")

    def place(self, vectors: np.ndarray) -> np.ndarray:
        latent = vectors @ self.axes
        return latent / np.maximum(1e-9, np.linalg.norm(latent, axis=1, keepdims=True))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled documents."""
        latent = self.place(np.stack([document_vector(text, self.rarity) for text in texts]))
        close = latent @ self.labelled.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, nearest, axis=1), 1e-6).astype("f8") ** 8
        return np.clip((weight * self.labels[nearest]).sum(1) / weight.sum(1), 0, 1)


def fit_neighbour_vote(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> NeighbourVote | None:
    """A ``NeighbourVote`` from a bounded number of labelled rows (``text``, ``label``); None if there are none.

    The trigrams' rarity comes from all of ``docs``.
    """
    rarity = trigram_rarity(docs, text_col)

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: document_vector(text, rarity).tobytes())

    found = labelled.select(vectors("text").alias("vector"), "label").collect()
    if not found:
        return None
    return NeighbourVote(
        np.stack([np.frombuffer(row["vector"], "f4") for row in found]), np.array([row["label"] for row in found]), rarity
    )


def with_quality(docs: DataFrame, model: NeighbourVote | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each text has label 1; 0.5 for all if nothing was labelled."""
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = (texts.iloc[at : at + 256].tolist() for at in range(0, len(texts), 256))
        return pd.Series(np.concatenate([np.empty(0), *(model.score(block) for block in blocks)]))

    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, picked by a hash of their id.

    Held-out documents and rows without a label are left aside. The sample is drawn from the narrow
    labels, so the texts aren't shuffled.
    """
    usable = labels.where(~held_out()).where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label"))
    picked = usable.distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label")


def fit_quality(spark: SparkSession, docs: DataFrame, base: str) -> NeighbourVote | None:
    """The vote of documents that ``<base>/labels`` marks with a quality, held-out ones aside."""
    return fit_neighbour_vote(docs, labelled_sample(docs, read_table(spark, base, "labels"), "quality", LABELLED_ROWS))


#: Documents with a lower score are taken for label 0.
KEEP_FROM = 0.3


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document of ``<base>/documents``.

    NULL and empty texts are scored like others. Repeated rows and rows without an id each get a row.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(spark, docs, base))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
