"""Tables stored by day whose every change shows as a whole or not at all.

New rows go to a folder of their own, ``rows/part=<name>/logymd=<day>``. Then one small
file under ``changes`` names, for each day concerned, that part, and whether it adds to
the day's rows or stands in for them. Readers follow the changes, so that

* a run stopped before that file is written has changed nothing and can be repeated,
* readers see all days of a change at once, also while the next one is being written,
* files are never altered: other days stay byte for byte as they were.

One job writes to a table at a time. Parts that no change names, or that later ones stand
in for, are left in place; the storage's own clean-up may remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_SCHEMA = "version bigint, logymd string, part string, replaces boolean, label string"
FILE_ROWS = 1_000_000
COUNTED_ROWS = 500_000  # these also wait in memory for their equals


def by_day(rows: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """``rows`` dealt out so that each day is written to one file per ``file_rows`` rows begun, by as many tasks.

    Rows of one battle go to the same file: side by side, their like values take less room on the way and in the file.
    """
    files = rows.groupBy("logymd").agg((F.floor((F.count(F.lit(1)) - 1) / file_rows) + 1).alias("_files"))
    # A row for each calendar day.
    joined = rows.withColumnRenamed("logymd", "_day").join(F.broadcast(files), F.col("_day").eqNullSafe(F.col("logymd"))).drop("_day")
    mixed = F.xxhash64(*[c for c in rows.columns if c != "logymd"])
    if "battleid" in rows.columns:
        mixed = F.when(F.col("battleid").isNull(), mixed).otherwise(F.xxhash64("battleid"))
    return joined.withColumn("_file", F.pmod(mixed, "_files")).repartition("logymd", "_file").select(*rows.columns)


def counted_by_day(rows: DataFrame, sizes: dict[str | None, int] | None = None, file_rows: int = COUNTED_ROWS) -> DataFrame:
    """The different rows of ``rows``, nulls being equal, each with ``n``, how often it occurs, dealt out to be written by day.

    A task gets the rows of one file, about ``file_rows`` of one day, and finds equal ones among these:
    what it holds grows neither with the log nor with a common value of one column. Grouping before the
    exchange would hold most rows of each input file, as hardly any are equal. ``sizes`` are the rows
    of each day, or more, if known already.
    """
    sizes = day_sizes(rows) if sizes is None else sizes
    files, first = [], 0
    for day, size in sizes.items():
        files.append((day, first, (size - 1) // file_rows + 1))
        first += files[-1][2]
    places = rows.sparkSession.createDataFrame(files, "_day string, _first int, _files int")
    dealt = rows.join(F.broadcast(places), F.col("logymd").eqNullSafe(F.col("_day")))
    file = (F.col("_first") + F.pmod(F.xxhash64(*rows.columns), "_files")).cast("int")
    return dealt.select("*", file.alias("_file")).repartitionById(max(first, 1), "_file").groupBy(*rows.columns, "_file").agg(
        F.count(F.lit(1)).alias("n")
    ).drop("_file")


def day_sizes(rows: DataFrame) -> dict[str | None, int]:
    """The number of rows of each calendar day."""
    return {row.logymd: row.n for row in rows.groupBy("logymd").agg(F.count(F.lit(1)).alias("n")).collect()}


def write_days(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Writes ``rows`` to a folder for each day.

    A task's first day goes straight to its file. Spark would sort a task's rows by day otherwise, and hold
    all of them for that, even if they are of one day; it still does so from a second day on.
    """
    spark, name = rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        rows.write.mode(mode).partitionBy("logymd").parquet(path)
    finally:
        spark.conf.set(name, previous)


@dataclass(frozen=True)
class DayTable:
    """The table under ``path`` with the columns of ``schema``; ``logymd`` is one of them.

    Rows are written as they are partitioned: ``by_day`` gives large ones few files a day.
    """

    path: str
    schema: T.StructType

    def changes(self, spark: SparkSession) -> list[Row]:
        """All changes so far: one row for each change and day."""
        try:
            return spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.path}/changes").collect()
        except AnalysisException:
            return []

    def parts(self, spark: SparkSession) -> dict[str | None, list[str]]:
        """The parts that hold each day's rows now."""
        held: dict[str | None, list[str]] = {}
        for change in sorted(self.changes(spark), key=lambda x: x.version):
            held[change.logymd] = [*([] if change.replaces else held.get(change.logymd, [])), *([change.part] if change.part else [])]
        return {day: parts for day, parts in held.items() if parts}

    def read(self, spark: SparkSession, days: Iterable[str | None] | None = None) -> DataFrame:
        """The table's rows as of now, of the given days or all; a filter on ``logymd`` prunes folders."""
        held = self.parts(spark)
        places = {f"{part}/{day or ''}" for day in (held if days is None else set(days) & set(held)) for part in held[day]}
        if not places:
            return spark.createDataFrame([], self.schema)
        inner = [field for field in self.schema if field.name != "logymd"]
        stored = T.StructType([*inner, T.StructField("part", T.StringType()), T.StructField("logymd", T.StringType())])
        folders = sorted({place.split("/")[0] for place in places})
        rows = spark.read.schema(stored).option("basePath", f"{self.path}/rows").parquet(*[f"{self.path}/rows/part={x}" for x in folders])
        return rows.where(F.concat_ws("/", "part", F.coalesce("logymd", F.lit(""))).isin(sorted(places))).select(*self.schema.names)

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Adds ``rows`` to their days. With a ``label`` that an earlier change has, nothing happens: the rows are in the table."""
        if label is None or all(change.label != label for change in self.changes(rows.sparkSession)):
            self._change(rows, (), label)

    def replace(self, rows: DataFrame, days: Iterable[str | None] | None) -> None:
        """Puts ``rows`` in place of all rows of ``days``, ``None`` for every day; a day without new rows keeps none."""
        if days is None:
            return self._change(rows, None, None)
        days = list(dict.fromkeys(days))
        known = F.col("logymd").isin([day for day in days if day is not None])
        self._change(rows.where(known | F.col("logymd").isNull() if None in days else known), days, None)

    def merge_small_files(self, spark: SparkSession, most_parts: int = 4, file_rows: int = FILE_ROWS) -> list[str | None]:
        """Rewrites days that lie in more than ``most_parts`` parts into few files; returns these days."""
        crowded = [day for day, parts in self.parts(spark).items() if len(parts) > most_parts]
        if crowded:
            self._change(by_day(self.read(spark, crowded), file_rows), crowded, None)
        return crowded

    def _change(self, rows: DataFrame, replaced: Iterable[str | None] | None, label: str | None) -> None:
        spark, part = rows.sparkSession, f"p{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/part={part}"
        rows.select(*self.schema.names).write.partitionBy("logymd").parquet(folder)
        stored = spark.read.schema(self.schema).parquet(folder).select("logymd").distinct()
        found = {row.logymd for row in stored.collect()}  # calendar days
        replaced = set(self.parts(spark)) | found if replaced is None else set(replaced)
        self._commit(spark, [(day, part if day in found else None, day in replaced) for day in found | replaced], label)

    def _commit(self, spark: SparkSession, days: list[tuple[str | None, str | None, bool]], label: str | None) -> None:
        version = max((change.version for change in self.changes(spark)), default=0) + 1
        # A change without days still has to tell its label.
        rows = [(version, *day, label) for day in days or [(None, None, False)]]
        spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/changes")
