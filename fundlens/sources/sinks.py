"""Writers: whole snapshots, dated result folders and partitions.

Every write goes through Spark's committers, so a lost executor only reruns
its tasks and a half-written job leaves no visible files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.runtime import cut_lineage


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace whatever is at ``path`` with ``df``; a rerun leaves one copy."""
    df.write.mode("overwrite").parquet(path)


def dated_folder(root: str, run_date: dt.date, column: str = "run_date") -> str:
    return f"{root.rstrip('/')}/{column}={run_date.isoformat()}"


def write_dated(df: DataFrame, root: str, run_date: dt.date, column: str = "run_date") -> str:
    """Write ``df`` to ``root/run_date=yyyy-MM-dd``, replacing that folder only.

    An empty ``df`` still replaces the folder (with a schema-only file), so a
    rerun that ranks nothing clears the previous result of that date.
    """
    path = dated_folder(root, run_date, column)
    if column in df.columns:
        df = df.drop(column)
    df.write.mode("overwrite").parquet(path)
    return path


def write_partitions(
    df: DataFrame,
    root: str,
    column: str,
    empty_values: Sequence[dt.date] = (),
) -> None:
    """Replace the partitions of ``column`` present in ``df``, leaving the others.

    ``empty_values`` names partitions that must exist but hold no row; each is
    replaced by an empty folder.
    """
    # Cluster rows by partition value first, so a value is written as one file
    # rather than one per task. The rebalance hint lets adaptive execution split
    # a value that holds an outsized share of the rows over several tasks and
    # merge small ones, so no single writer takes a hot value whole.
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )
    for value in empty_values:
        write_dated(df.limit(0), root, value, column)


def replace_partitions(df: DataFrame, root: str, column: str, values: DataFrame) -> None:
    """Replace every partition named in ``values``; those without a row in ``df`` become empty.

    ``df`` is saved first, so what is empty follows from the new rows and not
    from what an earlier run left under ``root``.
    """
    df = cut_lineage(df)
    missing = values.select(column).distinct().join(df.select(column).distinct(), column, "left_anti")
    write_partitions(df, root, column, [row[0] for row in missing.collect()])


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with a declared schema (partition column included)."""
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
