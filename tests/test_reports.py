"""Reports and day counts on small made-up tables, with every expected value written out."""

import json

from lanedrift.operators import cohort, insights, quality, report, shares
from lanedrift.spec import AuditSpec

COMPARED = (
    "logymd string, record_no int, heroid long, hero_name string, config_roadsort string, config_primary_route string, config_secondary_route string, "
    "actual_primary string, actual_secondary string, gold_lane_pct double, mid_lane_pct double, roam_lane_pct double, jungle_lane_pct double, "
    "exp_lane_pct double, mismatch boolean, reason string"
)
ROWS = [
    ("2026-01-01", 0, 7, "Ada", "2", "中路", None, "金币路", None, 0.9, 0.1, 0.0, 0.0, 0.0, True, "主路(金币路 != 中路)"),
    ("2026-01-01", 1, 3, None, None, None, None, "中路", "游走", 0.0, 0.6, 0.4, 0.0, 0.0, True, "主路(中路 != None)|副路(游走 != 无)"),
    ("2026-01-01", 2, 5, "Bo", "5", "金币路", None, "金币路", None, 1.0, 0.0, 0.0, 0.0, 0.0, False, ""),
    ("2026-01-02", 2, 5, "Bo", "5", "金币路", None, "金币路", None, 1.0, 0.0, 0.0, 0.0, 0.0, False, ""),
]
HERO_3 = """英雄ID：3
英雄名字：未知
  线上主分路：中路 | 线上副分路：游走
  线上占比：金币0.00% 中路60.00% 游走40.00% 打野0.00% 经验0.00%
  配置主分路：无 | 配置副分路：无
  配置RoadSort：
  对比原因：主路(中路 != None)|副路(游走 != 无)
"""


def test_digest_text_and_payload(spark):
    got = {r.logymd: r for r in report.digest(spark.createDataFrame(ROWS, COMPARED), AuditSpec(digest_rows=1)).collect()}
    first, second = got["2026-01-01"], got["2026-01-02"]
    assert first["count"] == 2 and second["count"] == 0
    assert first.text == "英雄分路对比结果：\n总计：2 个英雄主/副分路不一致\n\n" + HERO_3 + "-" * 80 + "\n... 共2条，消息仅展示前1条(避免超长)"
    assert second.text == "英雄分路对比结果：\n总计：0 个英雄主/副分路不一致\n\n✅ 无不符合的英雄，配置和线上数据完全一致！"
    assert second.payload == '{"msg_type":"text","content":{"text":"' + second.text.replace("\n", "\\n") + '"}}'
    assert json.loads(first.payload) == {"msg_type": "text", "content": {"text": first.text}}


def test_preview_lists_the_first_heroes(spark):
    compared = spark.createDataFrame(ROWS, COMPARED)
    assert [tuple(r) for r in report.digest_preview(compared, 1).collect()] == [("2026-01-01", 1, 3, 2)]
    assert sorted(tuple(r) for r in report.digest_preview(compared, 9).collect()) == [("2026-01-01", 1, 3, 2), ("2026-01-01", 2, 7, 2)]


AUDIT = "logymd string, battleid long, accountid long, zoneid long, heroid long, pvptype long, isinvalidbattle long, fake_ai long"


def test_roster_with_very_many_accounts(spark):
    crowd = spark.range(200_000).selectExpr(
        "'d' logymd", "1L battleid", "id accountid", "1L zoneid", "id % 100 heroid", "2L pvptype", "0L isinvalidbattle", "IF(id = 0, NULL, id % 2) fake_ai"
    )
    ten = spark.createDataFrame([("d", 2, i, 1, i, 2, 0, 0) for i in range(10)] * 2, AUDIT)
    counts = cohort.roster_counts(crowd.unionByName(ten))
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in counts.collect()) == [("d", 1, 200_000, 99_999, 100, 200_000), ("d", 2, 10, 10, 10, 20)]
    assert [tuple(r) for r in cohort.complete_battles(crowd.unionByName(ten)).collect()] == [("d", 2)]


def test_cohort_effect_counts_a_null_hero(spark):
    schema = "logymd string, battleid long, accountid long, zoneid long, heroid long, roadsort long"
    plays = [("d", i, i, 1, None, 1) for i in range(12)]
    eligible, clean = spark.createDataFrame(plays, schema), spark.createDataFrame(plays[:11], schema)
    row = insights.cohort_effect(eligible, clean).first()
    assert (row.heroid, row.eligible_plays, row.clean, row.max_shift) == (None, 12, 11, 0.0)


def test_zone_disagreements_by_hand(spark):
    schema = "logymd string, battleid long, accountid long, zoneid long"
    plays = spark.createDataFrame([("a", 1, 1, 5), ("a", 1, 2, 5), ("b", 2, 1, 5)], schema)
    audit = spark.createDataFrame([("a", 1, 1, 5), ("a", 1, 2, 6)], schema)
    assert [tuple(r) for r in quality.zone_disagreements(plays, audit).collect()] == [("a", 2, 1)]


def test_share_rows_stop_at_the_cap(spark):
    schema = "logymd string, battleid long, accountid long, zoneid long, heroid long, roadsort long"
    plays = spark.createDataFrame([("d", i, i, 1, hero, 1) for hero in (4, 2, 9) for i in range(10)], schema)
    table = shares.lane_shares(plays)
    capped = shares.capped_shares(table, 2).collect()
    assert len(capped) == 2
