"""Writers: Parquet, ORC and CSV, partitioned or compacted to a few files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.session import new_work_path

_CSV_KEEP_TEXT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "quoteAll": False,
    "emptyValue": '""',
    "nullValue": "",
    "escape": '"',
}


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``df`` to ``path``.

    The default mode refuses to touch an existing folder. CSV keeps spaces,
    writes a header, quotes fields that need it and writes empty text as
    ``""`` so it stays distinct from NULL.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        for k, v in _CSV_KEEP_TEXT.items():
            writer = writer.option(k, v)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new Parquet table under the session's shared folder and return that table."""
    path = new_work_path(df.sparkSession, label)
    write(df, path)
    return df.sparkSession.read.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that a path names, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists in whatever file system its path names."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself has made in this run."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """One ``col=value`` folder per value; NULL goes to the default partition folder.

    Rows are shuffled on the partition columns with the ``rebalance`` hint, so
    each folder gets few files, while adaptive execution splits the partition
    of a value that holds a large share of the rows over several writer tasks
    (that folder then gets a few more files) instead of one task writing it all.
    """
    gathered = df.hint("rebalance", *[F.col(c) for c in partition_by])
    write(gathered, path, fmt, mode, partition_by)


def write_compacted(df: DataFrame, path: str, files: int = 1, fmt: str = "parquet") -> None:
    """Replace the folder's contents with exactly ``files`` data files.

    A round-robin shuffle into ``files`` partitions makes every file non-empty
    when there are at least ``files`` rows; fewer files means fewer writer
    tasks, so keep ``files`` proportional to the data.
    """
    write(df.repartition(files), path, fmt, mode="overwrite")
