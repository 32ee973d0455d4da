"""Run summaries, digest previews, detail blocks and the notification digest per day.

Only bounded data is ever collected into one row: the digest gathers at most
``digest_rows`` blocks per day, picked with ``row_number() <= n``, which Spark
limits per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanedrift.functions.lanes import percent_text
from lanedrift.spec import DEFAULT_SPEC, AuditSpec

# Digest wording: title, total line, all-clear line, overflow note, separator.
DIGEST_TITLE = "英雄分路对比结果："
DIGEST_TOTAL = "总计：%d 个英雄主/副分路不一致"
DIGEST_ALL_CLEAR = "✅ 无不符合的英雄，配置和线上数据完全一致！"
DIGEST_OVERFLOW = "... 共%d条，消息仅展示前%d条(避免超长)"
DIGEST_SEPARATOR = "-" * 80

# Placeholders for missing values in a detail block: unknown name, no lane.
UNKNOWN_NAME = "未知"
NO_LANE = "无"


def share_percent_text(shares: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """The five rounded shares as ``75.93%`` text, one column per lane."""
    return shares.select(
        "logymd", "heroid", *[percent_text(F.col(f"{lane}_lane_pct")).alias(lane) for lane in spec.lane_order]
    )


def detail_block(spec: AuditSpec = DEFAULT_SPEC):
    """The seven-line text block describing one differing hero."""
    lines = [
        F.format_string("英雄ID：%s", F.col("heroid").cast("string")),
        F.format_string("英雄名字：%s", F.coalesce(F.col("hero_name"), F.lit(UNKNOWN_NAME))),
        F.format_string(
            "  线上主分路：%s | 线上副分路：%s",
            F.col("actual_primary"),
            F.coalesce(F.col("actual_secondary"), F.lit(NO_LANE)),
        ),
        F.format_string(
            "  线上占比：金币%s 中路%s 游走%s 打野%s 经验%s", *[percent_text(F.col(f"{lane}_lane_pct")) for lane in spec.lane_order]
        ),
        F.format_string(
            "  配置主分路：%s | 配置副分路：%s",
            F.coalesce(F.col("config_primary_route"), F.lit(NO_LANE)),
            F.coalesce(F.col("config_secondary_route"), F.lit(NO_LANE)),
        ),
        F.format_string("  配置RoadSort：%s", F.coalesce(F.col("config_roadsort"), F.lit(""))),
        F.format_string("  对比原因：%s", F.col("reason")),
    ]
    return F.concat_ws("\n", *lines)


def detail_blocks(compared: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """One text block per differing row."""
    return compared.where(F.col("mismatch")).select(
        "logymd", "heroid", "config_roadsort", detail_block(spec).alias("block")
    )


def run_summary(days: DataFrame, compared: DataFrame) -> DataFrame:
    """Per requested day: share rows, comparison rows, mismatches and whether all agree.

    ``days`` lists the requested days, so a day without data still gets a row.
    Every share row appears at least once in the comparison (a left join on the
    hero), so the share rows are the distinct heroes of the comparison; one
    aggregation over the comparison gives all three counts.
    """
    per_day = compared.groupBy("logymd").agg(
        F.count_distinct("heroid").alias("share_rows"),
        F.count(F.lit(1)).alias("comparison_rows"),
        F.count_if("mismatch").alias("mismatches"),
    )
    out = days.join(per_day, "logymd", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "logymd",
        F.coalesce("share_rows", zero).alias("share_rows"),
        F.coalesce("comparison_rows", zero).alias("comparison_rows"),
        F.coalesce("mismatches", zero).alias("mismatches"),
        ((F.coalesce("share_rows", zero) > 0) & (F.coalesce("mismatches", zero) == 0)).alias("all_clear"),
    )


def _hero_order(compared: DataFrame) -> list[str]:
    return ["heroid", "record_no"] if "record_no" in compared.columns else ["heroid"]


def first_mismatches(compared: DataFrame, n: int) -> DataFrame:
    """The first ``n`` differing rows of each day by hero id, with ``position`` and day ``total``.

    Both windows share the day partition, so the rows are exchanged once and
    the comparison is read once.
    """
    day = Window.partitionBy("logymd")
    first = compared.where(F.col("mismatch")).select(
        "*",
        F.row_number().over(day.orderBy(*_hero_order(compared))).alias("position"),
        F.count(F.lit(1)).over(day).alias("total"),
    )
    return first.where(F.col("position") <= n)


def digest_preview(compared: DataFrame, n: int = DEFAULT_SPEC.digest_rows) -> DataFrame:
    """Positions and hero ids of the first ``n`` differing heroes per day, with the day's total."""
    return first_mismatches(compared, n).select(
        "logymd", F.col("position").cast("int").alias("position"), "heroid", "total"
    )


def digest(compared: DataFrame, spec: AuditSpec = DEFAULT_SPEC) -> DataFrame:
    """One message per day that has share rows: ``count``, ``text`` and the JSON ``payload``.

    Each day's rows are numbered with the differing ones first, in hero order,
    so one window and one aggregation over the same day partition give the
    count and the first ``digest_rows`` blocks.
    """
    n = spec.digest_rows
    day = Window.partitionBy("logymd").orderBy(F.col("mismatch").desc(), *_hero_order(compared))
    numbered = compared.select("*", F.row_number().over(day).alias("position"))
    shown = F.col("mismatch") & (F.col("position") <= n)
    per_day = numbered.groupBy("logymd").agg(
        F.count_if("mismatch").alias("count"),
        F.array_sort(F.collect_list(F.when(shown, F.struct("position", detail_block(spec).alias("block"))))).alias("items"),
    )
    body = F.transform(
        F.col("items"), lambda item: F.concat(item["block"], F.lit("\n" + DIGEST_SEPARATOR))
    )
    text = F.concat_ws(
        "\n",
        F.lit(DIGEST_TITLE),
        F.format_string(DIGEST_TOTAL, F.col("count")),
        F.lit(""),
        F.when(F.col("count") == 0, F.lit(DIGEST_ALL_CLEAR)),
        F.when(F.col("count") > 0, F.array_join(body, "\n")),
        F.when(F.col("count") > n, F.format_string(DIGEST_OVERFLOW, F.col("count"), F.lit(n))),
    )
    out = per_day.select("logymd", F.col("count").cast("bigint").alias("count"), text.alias("text"))
    return out.withColumn("payload", message_payload(F.col("text")))


def message_payload(text):
    """The chat message body ``{"msg_type":"text","content":{"text":...}}`` as JSON text."""
    return F.to_json(F.struct(F.lit("text").alias("msg_type"), F.struct(text.alias("text")).alias("content")))
