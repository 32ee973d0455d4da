"""Lands both logs, arriving as streams, in tables stored by day, and keeps these in few files.

Each micro-batch becomes one change of its log's table, under the batch's number: a batch
that runs again after a stop finds its number there and adds nothing. Then days that have
gathered many parts are rewritten into one. Readers see a day before or after that, never
in between, and a rewriting that is stopped leaves the day as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.operators.quality import distinct_rows
from lanedrift.session import new_folder
from lanedrift.sinks.day_table import DayTable, by_day
from lanedrift.streaming.daily import run_to_end, stream_table
from lanedrift.streaming.jobs import AUDIT_SCHEMA, PLAY_SCHEMA

LOGS = {"battle_plays": PLAY_SCHEMA, "battle_audit": AUDIT_SCHEMA}
MOST_PARTS = 4  # of a day; one more, and they are merged


def landed_table(path: str, log: str) -> DayTable:
    """The table under ``path`` in which ``log`` lands."""
    return DayTable(f"{path}/{log}", LOGS[log])


def land_log(spark: SparkSession, folder: str, path: str, log: str, files_per_batch: int | None = None) -> DayTable:
    """Takes in what has arrived of ``log`` in ``folder``; a later call with the same ``path`` goes on from there."""
    table = landed_table(path, log)

    def land(batch: DataFrame, batch_id: int) -> None:
        table.add(by_day(batch), label=f"batch {batch_id}")
        table.merge_small_files(batch.sparkSession, MOST_PARTS)

    run_to_end(stream_table(spark, folder, log, LOGS[log], files_per_batch), land, f"{path}/progress/{log}")
    return table


def day_report(rows: DataFrame, log: str) -> DataFrame:
    """Per day of a stored log: rows, distinct rows, battles and data files."""
    battles = distinct_rows(rows).groupBy("logymd", "battleid").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("distinct_n"))
    sums = battles.groupBy("logymd").agg(
        F.sum("n").alias("row_count"), F.sum("distinct_n").alias("distinct_rows"), F.count("battleid").alias("battles")
    )
    named = rows.select("logymd", F.input_file_name().alias("file"))
    files = named.groupBy("logymd").agg(F.size(F.collect_set("file")).cast("bigint").alias("files"))
    return sums.join(files, "logymd").select(F.lit(log).alias("log"), "*")


def landed_logs(spark: SparkSession, folder: str, path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """What both stored logs hold per day, after taking in all that has arrived in ``folder``."""
    path = path or new_folder(spark, "landed")
    reports = [day_report(land_log(spark, folder, path, log, files_per_batch).read(spark), log) for log in LOGS]
    return reports[0].unionByName(reports[1])
