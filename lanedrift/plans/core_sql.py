"""SQL statements of what the core jobs compute, over tables registered by name.

They restate the jobs in plain SQL for cross-checking in another engine (the
tests run them in DuckDB). Each builds on the same common table expressions.
"""

from __future__ import annotations

# Log lane codes per lane, as SQL lists.
GOLD_CODES = "(1, 5)"
MID_CODES = "(2)"
ROAM_CODES = "(3, 3000, 3001, 3002, 3003, 3004, 3005, 3101, 3105)"
JUNGLE_CODES = "(4)"
EXP_CODES = "(101, 105)"
KNOWN_CODES = "(1, 2, 3, 4, 5, 101, 105, 3000, 3001, 3002, 3003, 3004, 3005, 3101, 3105)"


def cohort_ctes(day_filter: str) -> str:
    """WITH-clause bodies from the day scan to lane shares and observed lanes.

    ``day_filter`` is a predicate on ``logymd`` applied to both logs.
    """
    return f"""
scan AS (
  SELECT logymd, battleid, accountid, zoneid, heroid, roadsort, battletype, minranklevel, realpvptype
  FROM battle_plays WHERE {day_filter}
), eligible AS (
  SELECT logymd, battleid, accountid, zoneid, heroid, roadsort, minranklevel, realpvptype FROM scan
  WHERE zoneid < 57000 AND battletype = 2 AND roadsort IN {KNOWN_CODES}
    AND minranklevel >= 16 AND realpvptype IN (1, 2, 59, 90)
), audit AS (
  SELECT * FROM battle_audit WHERE {day_filter}
), flagged AS (
  SELECT DISTINCT logymd, accountid, zoneid FROM audit WHERE fake_ai <> 0
), unflagged AS (
  SELECT * FROM eligible e WHERE NOT EXISTS (
    SELECT 1 FROM flagged f WHERE f.logymd = e.logymd AND f.accountid = e.accountid AND f.zoneid = e.zoneid)
), valid_audit AS (
  SELECT * FROM audit WHERE zoneid < 57000 AND pvptype IN (2) AND isinvalidbattle = 0
), roster AS (
  SELECT logymd, battleid, COUNT(DISTINCT accountid) AS accounts,
         COUNT(DISTINCT CASE WHEN fake_ai = 0 THEN accountid END) AS humans,
         COUNT(DISTINCT heroid) AS heroes, COUNT(*) AS audit_rows
  FROM valid_audit GROUP BY logymd, battleid
), complete AS (
  SELECT logymd, battleid FROM roster WHERE accounts = 10 AND humans = 10 AND heroes = 10
), clean AS (
  SELECT u.* FROM unflagged u WHERE EXISTS (
    SELECT 1 FROM complete c WHERE c.logymd = u.logymd AND c.battleid = u.battleid)
), counts AS (
  SELECT logymd, heroid,
    COUNT(*) FILTER (WHERE roadsort IN {GOLD_CODES}) AS gold_n,
    COUNT(*) FILTER (WHERE roadsort IN {MID_CODES}) AS mid_n,
    COUNT(*) FILTER (WHERE roadsort IN {ROAM_CODES}) AS roam_n,
    COUNT(*) FILTER (WHERE roadsort IN {JUNGLE_CODES}) AS jungle_n,
    COUNT(*) FILTER (WHERE roadsort IN {EXP_CODES}) AS exp_n,
    COUNT(*) AS total
  FROM clean GROUP BY logymd, heroid
), shares AS (
  SELECT logymd, heroid,
    CAST((20000 * gold_n + total) // (2 * total) AS DOUBLE) / 10000 AS gold_lane_pct,
    CAST((20000 * mid_n + total) // (2 * total) AS DOUBLE) / 10000 AS mid_lane_pct,
    CAST((20000 * roam_n + total) // (2 * total) AS DOUBLE) / 10000 AS roam_lane_pct,
    CAST((20000 * jungle_n + total) // (2 * total) AS DOUBLE) / 10000 AS jungle_lane_pct,
    CAST((20000 * exp_n + total) // (2 * total) AS DOUBLE) / 10000 AS exp_lane_pct,
    total AS plays
  FROM counts WHERE total >= 10 AND heroid IS NOT NULL
), lanes_long AS (
  SELECT logymd, heroid, 1 AS tie, '金币路' AS lane, gold_lane_pct AS share FROM shares
  UNION ALL SELECT logymd, heroid, 2, '中路', mid_lane_pct FROM shares
  UNION ALL SELECT logymd, heroid, 3, '游走', roam_lane_pct FROM shares
  UNION ALL SELECT logymd, heroid, 4, '打野', jungle_lane_pct FROM shares
  UNION ALL SELECT logymd, heroid, 5, '经验路', exp_lane_pct FROM shares
), ranking AS (
  SELECT logymd, heroid, CAST(ROW_NUMBER() OVER (PARTITION BY logymd, heroid ORDER BY share DESC, tie) AS INTEGER) AS lane_rank,
         lane, share
  FROM lanes_long
), observed AS (
  SELECT r1.logymd, r1.heroid, r1.lane AS actual_primary,
         CASE WHEN r2.share > 0.30 THEN r2.lane END AS actual_secondary, r2.share AS second_share
  FROM ranking r1 JOIN ranking r2 ON r1.logymd = r2.logymd AND r1.heroid = r2.heroid
  WHERE r1.lane_rank = 1 AND r2.lane_rank = 2
)"""


DEFAULT_DAY_FILTER = "logymd IN ('2026-03-25')"
ALL_DAYS = "logymd IS NOT NULL"


def with_cohort(select: str, day_filter: str = DEFAULT_DAY_FILTER) -> str:
    return f"WITH {cohort_ctes(day_filter)}\n{select}"


DAY_SCAN_SQL = with_cohort("SELECT * FROM scan")
ELIGIBLE_PLAYS_SQL = with_cohort("SELECT logymd, battleid, accountid, zoneid, heroid, roadsort FROM eligible")
VALID_AUDIT_ROWS_SQL = with_cohort("SELECT * FROM valid_audit")
FLAGGED_ACCOUNTS_SQL = with_cohort(
    "SELECT logymd, accountid, zoneid, COUNT(DISTINCT battleid) AS battles FROM audit "
    "WHERE fake_ai <> 0 AND accountid IS NOT NULL AND zoneid IS NOT NULL GROUP BY logymd, accountid, zoneid"
)
EXCLUDE_FLAGGED_SQL = with_cohort("SELECT logymd, battleid, accountid, zoneid, heroid, roadsort FROM unflagged")
ROSTER_COUNTS_SQL = with_cohort("SELECT * FROM roster")
COMPLETE_BATTLES_SQL = with_cohort("SELECT * FROM complete")
CLEAN_PLAYS_SQL = with_cohort("SELECT logymd, battleid, accountid, zoneid, heroid, roadsort FROM clean")
LANE_BUCKET_SQL = with_cohort(
    f"""SELECT logymd, battleid, accountid, heroid, roadsort,
      CASE WHEN roadsort IN {GOLD_CODES} THEN 'gold' WHEN roadsort IN {MID_CODES} THEN 'mid'
           WHEN roadsort IN {ROAM_CODES} THEN 'roam' WHEN roadsort IN {JUNGLE_CODES} THEN 'jungle'
           WHEN roadsort IN {EXP_CODES} THEN 'exp' END AS lane
    FROM scan"""
)
LANE_COUNTS_SQL = with_cohort("SELECT * FROM counts")
LANE_SHARES_SQL = with_cohort("SELECT * FROM shares")
CAPPED_SHARES_SQL = with_cohort(
    "SELECT logymd, heroid, gold_lane_pct, mid_lane_pct, roam_lane_pct, jungle_lane_pct, exp_lane_pct, plays FROM ("
    "SELECT *, ROW_NUMBER() OVER (PARTITION BY logymd ORDER BY heroid) AS place FROM shares) WHERE place <= 50000"
)
LANE_RANKING_SQL = with_cohort("SELECT * FROM ranking")
OBSERVED_LANES_SQL = with_cohort("SELECT * FROM observed")
SHARE_PERCENT_TEXT_SQL = with_cohort(
    "SELECT logymd, heroid, printf('%.2f%%', gold_lane_pct * 100) AS gold, printf('%.2f%%', mid_lane_pct * 100) AS mid, "
    "printf('%.2f%%', roam_lane_pct * 100) AS roam, printf('%.2f%%', jungle_lane_pct * 100) AS jungle, "
    "printf('%.2f%%', exp_lane_pct * 100) AS exp FROM shares"
)
