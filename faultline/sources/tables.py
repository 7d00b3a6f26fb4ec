"""Read the raw git tables and the history store with their declared schemas.

A table ``name`` under a root folder lives at ``<root>/<name>.parquet``: either a
single Parquet file or a folder of part files (the store writes folders
partitioned by ``repo``).  Reads always pass an explicit schema, so no file
footers are sampled for inference and column order is fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from faultline import schemas


# Marks a row that only keeps the partition of a stored repository in a table.
NO_ROWS = "no_rows"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``missing_ok`` a missing table reads as an empty DataFrame of the same
    schema instead of raising.
    """
    schema = schemas.TABLES[name]
    path = table_path(root, name)
    if missing_ok and not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        stored = name in schemas.STORE_TABLES
        df = spark.read.schema(StructType([*schema, StructField(NO_ROWS, BooleanType())]) if stored else schema).parquet(path)
    except AnalysisException:
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise
    return (df.where(F.col(NO_ROWS).isNull()) if stored else df).select(*schema.fieldNames())


@dataclass(frozen=True)
class RawHistory:
    """The raw git tables of many repositories."""

    repositories: DataFrame
    git_refs: DataFrame
    commit_log: DataFrame
    commit_parents: DataFrame
    tree_entries: DataFrame


@dataclass(frozen=True)
class History:
    """The stored history: commits, their file snapshots and the people."""

    commits: DataFrame
    file_paths: DataFrame
    collaborators: DataFrame


def read_raw(spark: SparkSession, root: str) -> RawHistory:
    return RawHistory(*(read_table(spark, root, n) for n in schemas.RAW_TABLES))


def read_store(spark: SparkSession, root: str, below: str | None = None) -> History:
    """Read the three store tables; tables not written yet read as empty.

    With ``below``, the folder of another store, its rows are added for all repositories that
    the store under ``root`` has not written itself.
    """
    own = History(*(read_table(spark, root, n, missing_ok=True) for n in schemas.STORE_TABLES))
    if below is None:
        return own
    other = read_store(spark, below)
    tables = {}
    for name in schemas.STORE_TABLES:
        table, path = getattr(other, name), table_path(root, name)
        if _path_exists(spark, path):
            # The names of the written partitions; no file is read.
            written = spark.read.schema(schemas.STORE_TABLES[name]).parquet(path).select("repo").distinct()
            table = getattr(own, name).unionByName(table.join(written, "repo", "left_anti"))
        tables[name] = table
    return History(**tables)
