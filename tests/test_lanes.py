"""Lane expressions: declared lanes, observed lanes, reasons, rounding and percent text."""

import pytest
from pyspark.sql import functions as F

from lanedrift.functions.lanes import percent_text, rounded_share
from lanedrift.operators import reconcile, shares

GOLD, MID, ROAM, JUNGLE, EXP = "金币路", "中路", "游走", "打野", "经验路"


@pytest.mark.parametrize(
    "text,primary,secondary",
    [
        ("4;", JUNGLE, None),
        ("; 2 ;;5;", MID, GOLD),
        ("1;2;3", EXP, MID),
        ("9;4", JUNGLE, None),
        ("4;4", JUNGLE, JUNGLE),
        ("4　;1", JUNGLE, EXP),
        (" 5 ;\t3", GOLD, ROAM),
        (None, None, None),
        ("", None, None),
        (";", None, None),
        ("nan", None, None),
        ("None", None, None),
        ("4.0", None, None),
        ("04", None, None),
        ("4,3", None, None),
    ],
)
def test_declared_lanes(spark, text, primary, secondary):
    config = spark.createDataFrame([(1, text)], "heroid long, config_roadsort string")
    row = reconcile.declared_lanes(config).first()
    assert (row.config_primary_route, row.config_secondary_route) == (primary, secondary)


@pytest.mark.parametrize(
    "lanes,declared,primary,secondary,reason",
    [
        ((0.7, 0.3, 0, 0, 0), "5", GOLD, None, ""),
        ((0.6999, 0.3001, 0, 0, 0), "5", GOLD, MID, "副路(中路 != 无)"),
        ((0, 0, 0, 0.5, 0.5), "4;1", JUNGLE, EXP, ""),
        ((0.2, 0.2, 0.2, 0.2, 0.2), "1", GOLD, None, "主路(金币路 != 经验路)"),
        ((0, 0.32, 0.32, 0, 0.36), "1;3", EXP, MID, "副路(中路 != 游走)"),
        ((0, 1, 0, 0, 0), None, MID, None, "主路(中路 != None)"),
    ],
)
def test_observed_lanes_and_reason(spark, lanes, declared, primary, secondary, reason):
    schema = "logymd string, heroid long, gold_lane_pct double, mid_lane_pct double, roam_lane_pct double, jungle_lane_pct double, exp_lane_pct double"
    observed = shares.with_observed_lanes(spark.createDataFrame([("d", 1, *map(float, lanes))], schema))
    config = spark.createDataFrame([(0, 1, "n", declared)], "record_no int, heroid long, hero_name string, config_roadsort string")
    row = reconcile.comparison(observed, config).first()
    assert (row.actual_primary, row.actual_secondary, row.reason) == (primary, secondary, reason)
    assert row.mismatch == (reason != "")


def test_declared_lists_and_reasons(spark):
    """Made-up heroes: declared list, shares of gold, mid, roam, jungle and exp, then both lane pairs and the reason."""
    cases = [
        ("5;2", (0.6, 0.4, 0.0, 0.0, 0.0), (GOLD, MID), (GOLD, MID), ""),
        ("2;5;", (0.6, 0.4, 0.0, 0.0, 0.0), (MID, GOLD), (GOLD, MID), "主路(金币路 != 中路)|副路(中路 != 金币路)"),
        (" 4 ;9;1", (0.0, 0.1, 0.0, 0.9, 0.0), (JUNGLE, EXP), (JUNGLE, None), "副路(无 != 经验路)"),
        ("1;", (0.0, 0.0, 0.05, 0.4, 0.55), (EXP, None), (EXP, JUNGLE), "副路(打野 != 无)"),
        ("nan", (0.0, 0.95, 0.05, 0.0, 0.0), (None, None), (MID, None), "主路(中路 != None)"),
    ]
    schema = "logymd string, heroid long, gold_lane_pct double, mid_lane_pct double, roam_lane_pct double, jungle_lane_pct double, exp_lane_pct double"
    observed = shares.with_observed_lanes(spark.createDataFrame([("d", i, *case[1]) for i, case in enumerate(cases)], schema))
    config = spark.createDataFrame([(i, i, None, case[0]) for i, case in enumerate(cases)], "record_no int, heroid long, hero_name string, config_roadsort string")
    for r in reconcile.comparison(observed, config).collect():
        _, _, declared, actual, reason = cases[r.heroid]
        assert (r.config_primary_route, r.config_secondary_route) == declared
        assert (r.actual_primary, r.actual_secondary) == actual
        assert (r.reason, r.mismatch) == (reason, reason != "")


def test_rounding_is_half_up_and_exact(spark):
    pairs = [(57, 800), (1, 3), (2, 3), (1, 8), (5, 10), (1, 20000), (3, 20000), (10, 10), (0, 10)]
    df = spark.createDataFrame(pairs, "n long, t long").select("n", "t", rounded_share(F.col("n"), F.col("t")).alias("s"))
    got = {(r.n, r.t): r.s for r in df.collect()}
    for n, t in pairs:
        expected = ((20000 * n + t) // (2 * t)) / 10000
        assert got[(n, t)] == expected
    assert got[(57, 800)] == 0.0713


def test_rounding_matches_integer_rule_everywhere(spark):
    df = spark.range(10, 600).withColumnRenamed("id", "t").withColumn("n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("t"))))
    df = df.select("n", "t", rounded_share(F.col("n"), F.col("t")).alias("s"))
    bad = df.where(F.col("s") != F.expr("CAST((20000 * n + t) div (2 * t) AS DOUBLE) / 10000")).count()
    assert bad == 0


def test_percent_text(spark):
    df = spark.createDataFrame([(0.7593,), (0.005,), (1.0,), (0.0,), (0.0001,)], "s double")
    assert [r.p for r in df.select(percent_text(F.col("s")).alias("p")).collect()] == ["75.93%", "0.50%", "100.00%", "0.00%", "0.01%"]
