"""Incremental per-day results over streamed logs.

Rows may arrive in any order, late rows included, so a day's result can change
whenever one of its rows arrives. Each micro-batch therefore

1. lands a pre-aggregated copy of its rows (counts per distinct row) under
   ``<work>/partials/<source>/batch=<id>/logymd=<day>``; replaying a batch after a
   failure overwrites the same folder, so nothing is counted twice;
2. recomputes only the days the batch touched, from the landed partials of those
   days (partition pruning keeps this proportional to the touched days), and
3. replaces those days in ``<work>/result`` with dynamic partition overwrite.
   A touched day whose result is empty writes one marker row, so a day's old
   rows never outlive a change that removes them.

Progress lives in the stream checkpoint at ``<work>/checkpoint``; a restart
resumes after the last committed batch. Both logs are read by one streaming
query (a union), so micro-batches never race each other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanedrift.sinks.day_table import counted_by_day, write_days
from lanedrift.sources.tables import TableSource

# Marker column set on the row that stands for "this day has no result rows".
EMPTY_DAY = "_empty_day"


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of the table ``name`` in ``folder``.

    The table is a folder of part files, with or without folders by day, or one or more
    files whose names begin with ``name``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = TableSource(folder).path(name)
    return reader.parquet(path if _is_folder(spark, path, schema) else f"{folder.rstrip('/')}/{name}*")


def _is_folder(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether ``path`` is a folder with files; only a folder itself, not a pattern, tells its days to Spark."""
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException:
        return False
    return any(f"{path.rsplit('/', 1)[-1]}/" in file for file in files)


def land(batch: DataFrame, keys: list[str], path: str, sizes: dict[str | None, int] | None = None) -> None:
    """Writes ``batch`` pre-aggregated to a count per distinct ``keys`` row, partitioned by day.

    ``sizes`` are the rows of each day, or more, if known already.
    """
    write_days(counted_by_day(batch.select(*keys), sizes), path, "overwrite")


def read_landed(spark: SparkSession, path: str, schema: T.StructType, days: DataFrame) -> DataFrame:
    """Landed partials of the given days across all batches; only these days' folders are read."""
    touched = [row.logymd for row in days.collect()]  # calendar days of one batch
    full = T.StructType([f for f in schema.fields if f.name != "logymd"] + [T.StructField("n", T.LongType()), T.StructField("logymd", T.StringType())])
    landed = spark.read.schema(full).option("basePath", path).parquet(path + "/batch=*")
    return landed.where(F.col("logymd").isin(touched))


def replace_days(result: DataFrame, days: DataFrame, path: str) -> None:
    """Replaces the result of ``days`` in the day-partitioned table at ``path``."""
    result = result.persist()
    filler = days.join(result.select("logymd").distinct(), "logymd", "left_anti")
    markers = filler.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields if f.name != "logymd"], "logymd"
    ).withColumn(EMPTY_DAY, F.lit(True))
    rows = result.select(*[c for c in result.columns if c != "logymd"], "logymd").withColumn(EMPTY_DAY, F.lit(False))
    spark = result.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.unionByName(markers).write.mode("overwrite").partitionBy("logymd").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        result.unpersist()


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current per-day result, without marker rows, columns in ``schema`` order."""
    full = T.StructType([f for f in schema.fields if f.name != "logymd"] + [T.StructField(EMPTY_DAY, T.BooleanType()), T.StructField("logymd", T.StringType())])
    return spark.read.schema(full).parquet(path).where(~F.col(EMPTY_DAY)).select(*schema.fieldNames())


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now, then stops; a later call resumes from ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
