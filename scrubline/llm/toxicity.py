"""Toxicity as an expected severity, by cumulative-link ordinal regression on sparse text features.

The features are the beginnings of words that occur more in toxic documents than in
others. One weight vector serves all severity grades; ordered thresholds separate them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.quality import held_out, labelled_sample
from scrubline.session import shared_dir
from scrubline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7, 8)
#: A feature beside the beginnings: the text's length in parts of so many characters.
LENGTH, LENGTH_UNIT = "", 200
#: Features, and labelled rows to fit on, at most.
FEATURES = 600
LABELLED_ROWS = 12_000
GRADES = 4


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Weights shared by all grades, and the thresholds between them."""

    weights: dict[str, float]
    thresholds: np.ndarray
    cut: float = 0.5
    finder: ahocorasick.Automaton = field(init=False, default=None, repr=False)

    def counts(self, text: str | None) -> Counter:
        """How many words of a whole text begin with each feature, and its length."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for feature in self.weights:
                if feature != LENGTH:
                    self.finder.add_word(feature, feature)
            self.finder.make_automaton()
        if not text or not len(self.finder):
            return Counter()
        text = text.lower()
        found = ((end - len(feature), feature) for end, feature in self.finder.iter(text))
        counts = Counter(feature for before, feature in found if before < 0 or not text[before].isalpha())
        return counts + Counter({LENGTH: len(text) // LENGTH_UNIT})

    def at_least(self, text: str | None) -> np.ndarray:
        """The probabilities that a text has at least grade 1, 2 and so on."""
        total = sum(self.weights[feature] * np.log1p(n) for feature, n in self.counts(text).items())
        return sigmoid(total - self.thresholds)

    def __getstate__(self):
        return self.__dict__ | {"finder": None}


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of ordered grades 0, 1, 2, ...

    P(grade >= k) is the sigmoid of the weighted features minus threshold k. Thresholds stay in order
    because their distances are exponentials.
    """
    top = int(max(grades.max(), 1))
    theta = np.concatenate((np.zeros(x.shape[1]), [1.0], np.zeros(top - 1)))
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def edge(gaps: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))

    for step in range(1, steps + 1):
        weights, gaps = theta[: x.shape[1]], theta[x.shape[1] :]
        total, limits = x @ weights, np.concatenate(([-np.inf], edge(gaps), [np.inf]))
        low, high = sigmoid(limits[grades] - total), sigmoid(limits[grades + 1] - total)
        low, high = np.where(grades == 0, 0, low), np.where(grades == top, 1, high)
        chance = np.maximum(high - low, 1e-12)
        by_limit = np.bincount(grades, high * (1 - high) / chance, top + 1)[:-1]
        by_limit = by_limit - np.bincount(grades, low * (1 - low) / chance, top + 1)[1:]
        by_gap = np.cumsum(by_limit[::-1])[::-1] * np.concatenate(([1], np.exp(gaps[1:])))
        slope = np.concatenate((x.T @ (low + high - 1), by_gap)) / len(x)
        slope[: x.shape[1]] -= penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[: x.shape[1]], edge(theta[x.shape[1] :])


def telling_beginnings(labelled: DataFrame) -> list[str]:
    """The word beginnings that most set ``toxic`` texts apart, by the documents that hold them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                seen[int(toxic)].update({w[:n] for w in words for n in BEGINNINGS if len(w) >= n} | {""})
        rows = [(feature, seen[1][feature], seen[0][feature]) for feature in seen[0].keys() | seen[1].keys()]
        yield pd.DataFrame(rows, columns=["feature", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInPandas(count, "feature string, toxic bigint, clean bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    all_toxic, all_clean = next(((r[1], r[2]) for r in counts.where("feature = ''").collect()), (0, 0))

    def rate(column: str, of: int):
        return (F.col(column) + 0.5) / F.lit(of + 1.0)

    lift = F.log(rate("toxic", all_toxic) / rate("clean", all_clean))
    best = counts.where("feature <> '' AND toxic >= 3").where(lift > 1).orderBy((lift * F.sqrt("toxic")).desc(), "feature")
    return [row["feature"] for row in best.limit(FEATURES).collect()]


def fit_severity(labelled: DataFrame) -> SeverityModel:
    """A model from a bounded number of rows of ``text`` and ``label`` (1: toxic, 0: not).

    The labels don't grade severity, so toxic texts are graded by how many telling words they hold:
    the lowest third gets 1, the next 2, the rest 3. Other texts are grade 0.
    """
    shared_dir(labelled.sparkSession)
    picked = labelled.select("text", F.col("label").alias("toxic")).checkpoint()
    features = [LENGTH, *telling_beginnings(picked)]
    model = SeverityModel(dict.fromkeys(features, 0.0), np.array([np.inf] * (GRADES - 1)))
    place = {feature: i for i, feature in enumerate(features)}

    @F.pandas_udf("map<int, int>")
    def sparse(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: {place[f]: n for f, n in model.counts(text).items()})

    found = picked.select(sparse("text").alias("counts"), "toxic").collect()
    toxic = np.array([row["toxic"] for row in found], dtype=bool)
    if len(features) == 1 or toxic.all() or not toxic.any():
        return model
    x = np.zeros((len(found), len(features)))
    for i, row in enumerate(found):
        x[i, list(row["counts"])] = list(row["counts"].values())
    words = x[:, 1:].sum(1)
    grades = np.where(toxic, 1 + np.searchsorted(np.quantile(words[toxic], [1 / 3, 2 / 3]), words), 0)
    weights, thresholds = fit_ordinal(np.log1p(x), grades)
    chance = sigmoid(np.log1p(x) @ weights - thresholds[0])
    cuts = np.unique(np.round(chance, 4))[:-1] + 5e-5
    right = [np.sum((chance > cut) == toxic) for cut in cuts]
    return SeverityModel(dict(zip(features, weights.tolist())), thresholds, float(cuts[np.argmax(right)]) if right else 0.5)


def with_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, expected ``severity`` (0 to 3), ``grade`` (the most likely) and ``toxic`` for every row.

    ``toxic`` is true if the chance of grade 1 or more exceeds the cut that separated the labelled texts best. NULL and empty texts hold no telling
    word and are graded like any such text; repeated rows and rows without an id each get a row.
    """

    @F.pandas_udf("struct<severity: double, grade: int, toxic: boolean>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        at_least = np.stack([model.at_least(text) for text in texts]) if len(texts) else np.empty((0, GRADES - 1))
        chance = -np.diff(np.pad(at_least, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0))), axis=1)
        return pd.DataFrame({"severity": at_least.sum(1), "grade": chance.argmax(1), "toxic": at_least[:, 0] > model.cut})

    return docs.select(F.col(id_col).alias("id"), grade(F.col(text_col)).alias("found")).select("id", "found.*")


def toxic_severity(spark: SparkSession, base: str) -> DataFrame:
    """How severe the toxicity of every document of ``<base>/documents`` is expected to be.

    It learns from ``<base>/labels``, leaving a fifth of the documents aside for measuring.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit_severity(labelled_sample(docs, read_table(spark, base, "labels"), "toxic", LABELLED_ROWS))
    return with_severity(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "severity", "grade", "toxic")
