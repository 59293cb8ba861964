"""Streaming flattening of JSON order documents landing as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrubline.plans.order_docs import flatten_order_lines

DOC_LINE_SCHEMA = "value string, received_at timestamp_ntz"


def document_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(DOC_LINE_SCHEMA).parquet(landing)


def start_flatten(
    spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one row per line item x contact of every landed line to ``out``.

    Flattening is row-local, so the stream keeps no state beyond its progress;
    the file sink's log makes each batch land exactly once across restarts.
    """
    flat = flatten_order_lines(document_stream(spark, landing))
    writer = (
        flat.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()
