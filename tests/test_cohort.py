"""Cohort rules on battles built in the test: one change at a time from clean ten-player battles."""

from lanedrift.operators import cohort, shares

PLAY_SCHEMA = "logymd string, battleid long, accountid long, zoneid long, heroid long, roadsort long, battletype long, minranklevel long, realpvptype long"
AUDIT_SCHEMA = "logymd string, battleid long, accountid long, zoneid long, heroid long, pvptype long, isinvalidbattle long, fake_ai long"
DAY = "2026-03-25"


def battle(bid, zone=1000, rank=16, day=DAY, first_account=None):
    base = first_account if first_account is not None else bid * 100
    plays = [(day, bid, base + s, zone, s + 1, 2, 2, rank, 1) for s in range(10)]
    audit = [(day, bid, base + s, zone, s + 1, 2, 0, 0) for s in range(10)]
    return plays, audit


def clean_count(spark, plays, audit):
    p = spark.createDataFrame(plays, PLAY_SCHEMA)
    a = spark.createDataFrame(audit, AUDIT_SCHEMA)
    return {r.battleid: r["count"] for r in cohort.clean_plays(p, a).groupBy("battleid").count().collect()}


def test_zone_and_rank_limits(spark):
    p1, a1 = battle(1, zone=56999)
    p2, a2 = battle(2, zone=57000)
    p3, a3 = battle(3, rank=15)
    assert clean_count(spark, p1 + p2 + p3, a1 + a2 + a3) == {1: 10}


def test_roster_must_hold_ten_distinct_humans_on_ten_heroes(spark):
    p1, a1 = battle(1)
    p2, a2 = battle(2)
    a2 = a2[:9]  # nine accounts
    p3, a3 = battle(3)
    a3 = a3 + [(DAY, 3, 399, 1000, 11, 2, 0, 0)]  # eleven accounts
    p4, a4 = battle(4)
    a4[9] = (DAY, 4, 409, 1000, 1, 2, 0, 0)  # repeated hero
    p5, a5 = battle(5)
    a5 = a5 + [(DAY, 5, 599, 1000, 11, 2, 0, 1)]  # an eleventh, flagged account
    p6, a6 = battle(6)
    a6 = a6 + [(DAY, 6, 699, 1000, 11, 2, 1, 0)]  # an eleventh row of an invalid battle
    assert clean_count(spark, p1 + p2 + p3 + p4 + p5 + p6, a1 + a2 + a3 + a4 + a5 + a6) == {1: 10, 6: 10}


def test_flagged_account_loses_all_its_plays_that_day_in_that_zone(spark):
    p1, a1 = battle(1)
    p2, a2 = battle(2, first_account=100)  # same accounts as battle 1
    a2[0] = (DAY, 2, 100, 1000, 1, 1, 0, 3)  # account 100 flagged in battle 2 (other mode)
    counts = clean_count(spark, p1 + p2, a1 + a2)
    assert counts == {1: 9}


def test_flag_in_other_zone_or_day_does_not_apply(spark):
    p1, a1 = battle(1)
    other_zone = [(DAY, 9, 100, 2000, 1, 2, 0, 1)]
    other_day = [("2026-03-24", 9, 100, 1000, 1, 2, 0, 1)]
    assert clean_count(spark, p1, a1 + other_zone + other_day) == {1: 10}


def test_null_fake_ai_drops_the_battle_but_not_the_account(spark):
    p1, a1 = battle(1)
    a1[0] = (DAY, 1, 100, 1000, 1, 2, 0, None)
    p2, a2 = battle(2, first_account=100)
    assert clean_count(spark, p1 + p2, a1 + a2) == {2: 10}


def test_duplicates(spark):
    p1, a1 = battle(1)
    assert clean_count(spark, p1 + p1[:1], a1 + a1[:1]) == {1: 11}


def test_min_support_and_share_rounding(spark):
    plays, audit = [], []
    for b in range(80):
        p, a = battle(b + 1)
        plays += p
        audit += a
    df = spark.createDataFrame(plays, PLAY_SCHEMA)
    clean = cohort.clean_plays(df, spark.createDataFrame(audit, AUDIT_SCHEMA))
    out = {r.heroid: r for r in shares.lane_shares(clean).collect()}
    assert set(out) == set(range(1, 11)) and all(r.plays == 80 and r.mid_lane_pct == 1.0 for r in out.values())
    nine = [(DAY, 1000 + i, 5000 + i, 1000, 77, 2, 2, 16, 1) for i in range(9)]
    assert shares.lane_shares(spark.createDataFrame(nine, PLAY_SCHEMA)).count() == 0
    gold = [(DAY, i, i, 1, 5, 1 if i < 57 else 4, 0, 0, 0) for i in range(800)]
    row = shares.lane_shares(spark.createDataFrame(gold, PLAY_SCHEMA)).first()
    assert row.gold_lane_pct == 0.0713


def test_days_are_independent(spark, data_root):
    from lanedrift.plans import core

    base = f"{data_root}/sf0.01"
    both = core.lane_shares(spark, base, days=["2026-03-24", "2026-03-25"])
    one = core.lane_shares(spark, base, days=["2026-03-24"]).unionByName(core.lane_shares(spark, base, days=["2026-03-25"]))
    assert sorted(map(repr, both.collect())) == sorted(map(repr, one.collect()))
