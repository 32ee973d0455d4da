"""SQL statements of the jobs on lane shifts and merged logs, for cross-checking in another engine."""

from __future__ import annotations

from lanedrift.plans.core_sql import ALL_DAYS, EXP_CODES, GOLD_CODES, JUNGLE_CODES, MID_CODES, ROAM_CODES, cohort_ctes

# Every clean play with a known hero and its lane; ties between lanes go to the first.
LANED_PLAYS = f"""SELECT logymd, heroid, accountid,
  CASE WHEN roadsort IN {GOLD_CODES} THEN 1 WHEN roadsort IN {MID_CODES} THEN 2 WHEN roadsort IN {ROAM_CODES} THEN 3
       WHEN roadsort IN {JUNGLE_CODES} THEN 4 WHEN roadsort IN {EXP_CODES} THEN 5 END AS tie
  FROM clean WHERE heroid IS NOT NULL"""
LANE_NAMES = "(VALUES (1, '金币路'), (2, '中路'), (3, '游走'), (4, '打野'), (5, '经验路')) AS names(tie, lane)"

LANE_SHIFT_SOURCES_SQL = f"""WITH {cohort_ctes("logymd BETWEEN '2026-03-16' AND '2026-03-29'")},
laned AS (SELECT *, logymd >= '2026-03-23' AS late FROM ({LANED_PLAYS}))
SELECT heroid, lane, plays_before, plays_after, "returning", share_before, share_after,
  share_after - share_before AS shift, switch_part, share_after - share_before - switch_part AS crowd_part
FROM (
  SELECT h.heroid, names.lane, h.plays_before, h.plays_after, COALESCE(s."returning", 0) AS "returning",
    (SELECT COUNT(*) FROM laned p WHERE p.heroid = h.heroid AND p.tie = names.tie AND NOT late) / h.plays_before AS share_before,
    (SELECT COUNT(*) FROM laned p WHERE p.heroid = h.heroid AND p.tie = names.tie AND late) / h.plays_after AS share_after,
    COALESCE(s.switch_part / h.plays_after, 0) AS switch_part
  FROM (SELECT heroid, COUNT(*) FILTER (WHERE NOT late) AS plays_before, COUNT(*) FILTER (WHERE late) AS plays_after FROM laned GROUP BY heroid) h
  CROSS JOIN {LANE_NAMES}
  LEFT JOIN (
    SELECT heroid, t.tie, COUNT(*) AS "returning", SUM(after_all * (after_n / after_all - before_n / before_all)) AS switch_part
    FROM (
      SELECT heroid, accountid, t.tie, COUNT(*) FILTER (WHERE late) AS after_all, COUNT(*) FILTER (WHERE NOT late) AS before_all,
        COUNT(*) FILTER (WHERE late AND l.tie = t.tie) AS after_n, COUNT(*) FILTER (WHERE NOT late AND l.tie = t.tie) AS before_n
      FROM laned l CROSS JOIN (SELECT tie FROM {LANE_NAMES}) t WHERE accountid IS NOT NULL GROUP BY heroid, accountid, t.tie
    ) t WHERE after_all > 0 AND before_all > 0 GROUP BY heroid, t.tie
  ) s ON s.heroid = h.heroid AND s.tie = names.tie
  WHERE h.plays_before >= 10 AND h.plays_after >= 10
)"""

LANE_SHIFT_DAY_SQL = f"""WITH {cohort_ctes(ALL_DAYS)},
laned AS ({LANED_PLAYS}), cuts AS (SELECT DISTINCT heroid, logymd AS change_day FROM laned), sides AS (
  SELECT c.heroid, c.change_day, l.logymd >= c.change_day AS late, l.tie, COUNT(*) AS n
  FROM cuts c JOIN laned l ON l.heroid = c.heroid GROUP BY ALL
), totals AS (
  SELECT *, SUM(n) OVER (PARTITION BY heroid, change_day, late) AS side_n, SUM(n) OVER (PARTITION BY heroid, change_day, tie) AS lane_n,
    SUM(n) OVER (PARTITION BY heroid, change_day) AS all_n FROM sides
), measured AS (
  SELECT heroid, change_day, COALESCE(SUM(n) FILTER (WHERE NOT late), 0) AS plays_before, COALESCE(SUM(n) FILTER (WHERE late), 0) AS plays_after,
    ARG_MAX(tie, n * 10 - tie) FILTER (WHERE NOT late) AS tie_before, ARG_MAX(tie, n * 10 - tie) FILTER (WHERE late) AS tie_after,
    2 * SUM(n * LN(n * all_n / (side_n * lane_n))) AS strength
  FROM totals GROUP BY heroid, change_day
), best AS (
  SELECT *, MAX(strength) OVER (PARTITION BY heroid) AS most FROM measured WHERE plays_before >= 10 AND plays_after >= 10
)
SELECT b.heroid, b.change_day, CAST(plays_before AS BIGINT) AS plays_before, CAST(plays_after AS BIGINT) AS plays_after,
  x.lane AS lane_before, y.lane AS lane_after, strength
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY heroid ORDER BY change_day) AS place FROM best WHERE strength >= most - 0.000001) b
JOIN {LANE_NAMES.replace('names', 'x')} ON x.tie = tie_before JOIN {LANE_NAMES.replace('names', 'y')} ON y.tie = tie_after
WHERE place = 1"""

BATTLE_LOG_MERGE_SQL = """WITH plays AS (
  SELECT *, COUNT(*) OVER (PARTITION BY battleid, accountid, heroid) AS n FROM (SELECT DISTINCT * FROM battle_plays)
  WHERE accountid IS NOT NULL AND heroid IS NOT NULL
), audits AS (
  SELECT *, COUNT(*) OVER (PARTITION BY battleid, accountid, heroid) AS n FROM (SELECT DISTINCT * FROM battle_audit)
  WHERE accountid IS NOT NULL AND heroid IS NOT NULL
)
SELECT COALESCE(a.logymd, p.logymd) AS logymd, COALESCE(a.battleid, p.battleid) AS battleid, COALESCE(a.accountid, p.accountid) AS accountid,
  COALESCE(a.heroid, p.heroid) AS heroid, CASE WHEN p.n IS NULL THEN 'audit' WHEN a.n IS NULL THEN 'plays' ELSE 'both' END AS source,
  p.logymd AS play_day, a.logymd AS audit_day, p.zoneid AS play_zone, a.zoneid AS audit_zone, p.roadsort, p.battletype, p.minranklevel,
  p.realpvptype, p.endtime, a.pvptype, a.isinvalidbattle, a.fake_ai
FROM plays p FULL JOIN audits a ON a.battleid = p.battleid AND a.accountid = p.accountid AND a.heroid = p.heroid
WHERE COALESCE(p.n, 1) = 1 AND COALESCE(a.n, 1) = 1"""
