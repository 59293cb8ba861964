"""Quality and toxicity on held-out labels, and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.llm import quality, toxicity
from scrubline.sources.tables import read_table

ODD_TEXTS = [(1, None), (None, ""), (3, "x"), (3, "x"), (4, "\U0001f600 " * 3), (5, "word " * 100_000)]


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.1", "labels")


def test_quality_of_held_out_documents(spark, data_root, labels):
    found = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    rows = found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(rows) == 2 and all(row["right"] > 0.95 for row in rows)


def test_toxicity_of_held_out_documents(spark, data_root, labels):
    found = toxicity.toxic_severity(spark, f"{data_root}/sf0.1").where("held_out").join(labels.withColumnRenamed("toxic", "is"), "doc_id")
    right = F.avg((F.col("toxic").cast("int") == F.col("is")).cast("int"))
    rows = {row["is"]: row for row in found.groupBy("is").agg(right.alias("right"), F.avg("severity").alias("severity")).collect()}
    assert rows[0]["right"] > 0.99 and rows[1]["right"] > 0.9
    assert rows[0]["severity"] < 0.2 < 1 < rows[1]["severity"]


def test_ordinal_regression_recovers_order():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3000, 2))
    grades = np.searchsorted([-1, 0.5, 2], 2 * x[:, 0] + rng.logistic(size=3000) * 0.3)
    weights, thresholds = toxicity.fit_ordinal(x, grades)
    assert weights[0] > 10 * abs(weights[1]) and (np.diff(thresholds) > 0).all()
    assert np.allclose(thresholds / weights[0], [-0.5, 0.25, 1], atol=0.1)


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string").withColumn("severity", F.lit("own"))
    labelled = spark.createDataFrame([("good words here", 1), ("$$$ $$$ $$$", 0), (None, 1)], "text string, label int")
    model = quality.fit_neighbour_vote(docs, labelled)
    scores = [row["score"] for row in quality.with_quality(docs, model).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert quality.fit_neighbour_vote(docs, labelled.limit(0)) is None
    assert quality.with_quality(docs.limit(0), model).count() == 0
    severe = toxicity.fit_severity(labelled.limit(0))
    rows = toxicity.with_severity(docs, severe).collect()
    assert [(round(r["severity"], 9), r["toxic"]) for r in rows] == [(0.0, False)] * 6
