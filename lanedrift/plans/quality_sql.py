"""SQL statements of what the source-quality jobs compute, for cross-checking in another engine."""

from __future__ import annotations

from lanedrift.plans.core_sql import DEFAULT_DAY_FILTER, KNOWN_CODES, cohort_ctes

PLAY_DAYS_FILTER = "logymd IN (SELECT DISTINCT logymd FROM battle_plays)"

INCOMPLETE_BATTLE_REASONS_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)}
SELECT logymd, battleid, accounts, humans, heroes,
  CASE WHEN accounts <> 10 THEN 'accounts' WHEN humans <> 10 THEN 'humans' ELSE 'heroes' END AS reason
FROM roster WHERE NOT (accounts = 10 AND humans = 10 AND heroes = 10)"""

COHORT_FUNNEL_SQL = f"""WITH {cohort_ctes(PLAY_DAYS_FILTER)},
days AS (SELECT DISTINCT logymd FROM scan),
hero_n AS (SELECT logymd, heroid, COUNT(*) AS n FROM clean GROUP BY logymd, heroid)
SELECT d.logymd,
  (SELECT COUNT(*) FROM scan s WHERE s.logymd = d.logymd) AS plays,
  (SELECT COUNT(*) FROM eligible s WHERE s.logymd = d.logymd) AS eligible,
  (SELECT COUNT(*) FROM unflagged s WHERE s.logymd = d.logymd) AS unflagged,
  (SELECT COUNT(*) FROM complete s WHERE s.logymd = d.logymd) AS complete,
  (SELECT COUNT(*) FROM clean s WHERE s.logymd = d.logymd) AS clean,
  (SELECT COUNT(DISTINCT heroid) FROM clean s WHERE s.logymd = d.logymd) AS heroes,
  (SELECT COUNT(*) FROM hero_n h WHERE h.logymd = d.logymd AND h.heroid IS NOT NULL AND h.n >= 10) AS share_heroes
FROM days d"""

UNKNOWN_LANE_CODES_SQL = f"""WITH day_rows AS (SELECT logymd, COUNT(*) AS n FROM battle_plays GROUP BY logymd)
SELECT p.logymd, p.roadsort, COUNT(*) AS plays, COUNT(DISTINCT p.heroid) AS heroes,
  CAST(COUNT(*) AS DOUBLE) / MAX(d.n) AS share
FROM battle_plays p JOIN day_rows d ON p.logymd = d.logymd
WHERE p.roadsort IS NULL OR p.roadsort NOT IN {KNOWN_CODES}
GROUP BY p.logymd, p.roadsort"""

DUPLICATE_PLAY_ROWS_SQL = """WITH g AS (
  SELECT logymd, COUNT(*) AS n FROM battle_plays
  GROUP BY logymd, battleid, accountid, zoneid, heroid, roadsort, battletype, minranklevel, realpvptype, endtime)
SELECT logymd, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_rows, (SUM(n) - COUNT(*))::BIGINT AS extra_rows,
  COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
FROM g GROUP BY logymd"""

DUPLICATE_AUDIT_ROWS_SQL = """WITH g AS (
  SELECT logymd, COUNT(*) AS n FROM battle_audit
  GROUP BY logymd, battleid, accountid, zoneid, heroid, pvptype, isinvalidbattle, fake_ai
), b AS (
  SELECT logymd, battleid, COUNT(DISTINCT accountid) AS a FROM battle_audit GROUP BY logymd, battleid
)
SELECT g.logymd, g.rows, g.extra_rows, b.battles, b.short_battles, b.long_battles
FROM (SELECT logymd, SUM(n)::BIGINT AS rows, (SUM(n) - COUNT(*))::BIGINT AS extra_rows FROM g GROUP BY logymd) g
JOIN (SELECT logymd, COUNT(*) AS battles, COUNT(*) FILTER (WHERE a < 10) AS short_battles,
             COUNT(*) FILTER (WHERE a > 10) AS long_battles FROM b GROUP BY logymd) b
ON g.logymd = b.logymd"""

ORPHAN_BATTLES_SQL = f"""WITH p AS (
  SELECT logymd, battleid, COUNT(*) AS n FROM battle_plays WHERE battleid IS NOT NULL GROUP BY logymd, battleid
), a AS (
  SELECT DISTINCT logymd, battleid FROM battle_audit WHERE battleid IS NOT NULL AND {PLAY_DAYS_FILTER}
), days AS (SELECT DISTINCT logymd FROM battle_plays)
SELECT d.logymd,
  (SELECT COUNT(*) FROM p WHERE p.logymd = d.logymd AND NOT EXISTS (
     SELECT 1 FROM a WHERE a.logymd = p.logymd AND a.battleid = p.battleid)) AS plays_only,
  (SELECT COUNT(*) FROM a WHERE a.logymd = d.logymd AND NOT EXISTS (
     SELECT 1 FROM p WHERE a.logymd = p.logymd AND a.battleid = p.battleid)) AS audit_only,
  (SELECT COALESCE(SUM(n), 0)::BIGINT FROM p WHERE p.logymd = d.logymd AND NOT EXISTS (
     SELECT 1 FROM a WHERE a.logymd = p.logymd AND a.battleid = p.battleid)) AS plays_only_rows
FROM days d"""

LATE_PLAYS_SQL = """WITH d AS (
  SELECT logymd, battleid,
    strftime(CAST(timezone('UTC', endtime) + INTERVAL 8 HOUR AS DATE), '%Y-%m-%d') AS end_day
  FROM battle_plays WHERE endtime IS NOT NULL)
SELECT logymd, end_day, COUNT(*) AS plays, COUNT(DISTINCT battleid) AS battles
FROM d WHERE end_day <> logymd GROUP BY logymd, end_day"""

ZONE_DISAGREEMENTS_SQL = f"""WITH p AS (
  SELECT logymd, battleid, accountid, list_sort(list_distinct(list(zoneid))) AS z FROM battle_plays
  WHERE battleid IS NOT NULL AND accountid IS NOT NULL GROUP BY logymd, battleid, accountid
), a AS (
  SELECT logymd, battleid, accountid, list_sort(list_distinct(list(zoneid))) AS z FROM battle_audit
  WHERE battleid IS NOT NULL AND accountid IS NOT NULL AND {PLAY_DAYS_FILTER} GROUP BY logymd, battleid, accountid
)
SELECT d.logymd, COUNT(a.battleid) AS matched, COUNT(*) FILTER (WHERE p.z <> a.z) AS disagreeing
FROM (SELECT DISTINCT logymd FROM battle_plays WHERE logymd IS NOT NULL) d LEFT JOIN p ON p.logymd = d.logymd
LEFT JOIN a ON p.logymd = a.logymd AND p.battleid = a.battleid AND p.accountid = a.accountid
GROUP BY d.logymd"""

AI_ACCOUNTS_SQL = """WITH f AS (
  SELECT accountid, COUNT(DISTINCT logymd) AS flagged_days, COUNT(DISTINCT battleid) AS flagged_battles
  FROM battle_audit WHERE fake_ai <> 0 AND accountid IS NOT NULL GROUP BY accountid
), b AS (
  SELECT accountid, COUNT(DISTINCT battleid) AS audit_battles FROM battle_audit GROUP BY accountid
), p AS (
  SELECT accountid, COUNT(*) AS plays FROM battle_plays GROUP BY accountid
)
SELECT f.accountid, f.flagged_days, f.flagged_battles, b.audit_battles, COALESCE(p.plays, 0) AS plays
FROM f JOIN b ON f.accountid = b.accountid LEFT JOIN p ON f.accountid = p.accountid"""

FLAGGED_PLAY_LOSS_SQL = f"""WITH {cohort_ctes(PLAY_DAYS_FILTER)},
removed AS (SELECT * FROM eligible EXCEPT ALL SELECT * FROM unflagged)
SELECT d.logymd, COALESCE(e.eligible, 0) AS eligible,
  COALESCE(r.removed, 0) AS removed, COALESCE(r.removed_in_complete, 0) AS removed_in_complete,
  COALESCE(r.accounts, 0) AS accounts
FROM (SELECT DISTINCT logymd FROM battle_plays WHERE logymd IS NOT NULL) d
LEFT JOIN (SELECT logymd, COUNT(*) AS eligible FROM eligible GROUP BY logymd) e ON e.logymd = d.logymd
LEFT JOIN (
  SELECT logymd, COUNT(*) AS removed,
    COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM complete c WHERE c.logymd = removed.logymd AND c.battleid = removed.battleid)) AS removed_in_complete,
    COUNT(DISTINCT accountid) AS accounts
  FROM removed GROUP BY logymd) r ON e.logymd = r.logymd"""

AI_BATTLE_RATE_SQL = f"""WITH a AS (SELECT * FROM battle_audit WHERE {PLAY_DAYS_FILTER}),
b AS (SELECT logymd, battleid, MAX(CASE WHEN fake_ai IS NOT NULL AND fake_ai <> 0 THEN 1 ELSE 0 END) AS ai
      FROM a GROUP BY logymd, battleid),
z AS (SELECT DISTINCT logymd, battleid, zoneid FROM a)
SELECT z.logymd, z.zoneid, COUNT(DISTINCT z.battleid) AS battles, COUNT(*) FILTER (WHERE b.ai = 1) AS ai_battles,
  CAST(COUNT(*) FILTER (WHERE b.ai = 1) AS DOUBLE) / COUNT(DISTINCT z.battleid) AS rate
FROM z JOIN b ON z.logymd = b.logymd AND z.battleid = b.battleid GROUP BY z.logymd, z.zoneid"""

FLAGGED_TEAMMATE_PLAYS_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
removed AS (SELECT logymd, battleid, COUNT(*) AS removed FROM eligible e WHERE EXISTS (
  SELECT 1 FROM flagged f WHERE f.logymd = e.logymd AND f.accountid = e.accountid AND f.zoneid = e.zoneid)
  GROUP BY logymd, battleid),
kept AS (SELECT logymd, battleid, COUNT(*) AS kept FROM clean GROUP BY logymd, battleid)
SELECT r.logymd, r.battleid, r.removed, k.kept FROM removed r JOIN kept k ON r.logymd = k.logymd AND r.battleid = k.battleid"""

NULL_FIELD_PROFILE_SQL = """
SELECT 'battle_plays' AS table_name, logymd, column_name, rows, nulls FROM (
  SELECT logymd, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE battleid IS NULL) AS battleid, COUNT(*) FILTER (WHERE accountid IS NULL) AS accountid,
    COUNT(*) FILTER (WHERE zoneid IS NULL) AS zoneid, COUNT(*) FILTER (WHERE heroid IS NULL) AS heroid,
    COUNT(*) FILTER (WHERE roadsort IS NULL) AS roadsort, COUNT(*) FILTER (WHERE battletype IS NULL) AS battletype,
    COUNT(*) FILTER (WHERE minranklevel IS NULL) AS minranklevel, COUNT(*) FILTER (WHERE realpvptype IS NULL) AS realpvptype,
    COUNT(*) FILTER (WHERE endtime IS NULL) AS endtime
  FROM battle_plays GROUP BY logymd
) UNPIVOT (nulls FOR column_name IN (battleid, accountid, zoneid, heroid, roadsort, battletype, minranklevel, realpvptype, endtime))
UNION ALL
SELECT 'battle_audit', logymd, column_name, rows, nulls FROM (
  SELECT logymd, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE battleid IS NULL) AS battleid, COUNT(*) FILTER (WHERE accountid IS NULL) AS accountid,
    COUNT(*) FILTER (WHERE zoneid IS NULL) AS zoneid, COUNT(*) FILTER (WHERE heroid IS NULL) AS heroid,
    COUNT(*) FILTER (WHERE pvptype IS NULL) AS pvptype, COUNT(*) FILTER (WHERE isinvalidbattle IS NULL) AS isinvalidbattle,
    COUNT(*) FILTER (WHERE fake_ai IS NULL) AS fake_ai
  FROM battle_audit GROUP BY logymd
) UNPIVOT (nulls FOR column_name IN (battleid, accountid, zoneid, heroid, pvptype, isinvalidbattle, fake_ai))"""

