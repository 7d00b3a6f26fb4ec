"""Ad hoc SQL over the stored history tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.tables import History


def history_sql(spark: SparkSession, history: History, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` (Spark SQL) with the views ``commits``, ``file_paths`` and ``collaborators``.

    Named parameters (``:name``) are bound from ``args``.
    """
    history.commits.createOrReplaceTempView("commits")
    history.file_paths.createOrReplaceTempView("file_paths")
    history.collaborators.createOrReplaceTempView("collaborators")
    return spark.sql(query, args=dict(args) if args else None)
