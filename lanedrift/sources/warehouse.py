"""Reading the logs straight from an external SQL warehouse over JDBC.

Only the requested days and the audit's columns leave the warehouse: the day
filter is a pushed-down ``WHERE`` and the projection becomes the ``SELECT``
list. Reads are split into ``partitions`` ranges of ``battleid`` so that many
executors pull in parallel. Cohort joins and aggregations then run in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.sources.tables import AUDIT_COLUMNS, PLAY_COLUMNS


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    days: Sequence[str],
    bounds: tuple[int, int],
    partitions: int,
    properties: dict[str, str] | None = None,
    split_column: str = "battleid",
) -> DataFrame:
    """The requested days of ``table`` with only ``columns``, read in ``partitions`` slices of ``split_column``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(partitions))
        .option("fetchsize", "10000")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().where(F.col("logymd").isin(list(days))).select(*columns)


def warehouse_scan(
    spark: SparkSession,
    url: str,
    days: Sequence[str],
    bounds: tuple[int, int],
    partitions: int,
    plays_table: str = "battle_plays",
    audit_table: str = "battle_audit",
    properties: dict[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both logs for the requested days, with the day filters applied in the warehouse."""
    plays = read_warehouse_table(spark, url, plays_table, [c for c, _ in PLAY_COLUMNS], days, bounds, partitions, properties)
    audit = read_warehouse_table(spark, url, audit_table, [c for c, _ in AUDIT_COLUMNS], days, bounds, partitions, properties)
    return plays, audit
