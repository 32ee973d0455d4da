"""SQL statements of what the insight jobs compute, for cross-checking in another engine."""

from __future__ import annotations

from lanedrift.plans.core_sql import (
    DEFAULT_DAY_FILTER,
    EXP_CODES,
    GOLD_CODES,
    JUNGLE_CODES,
    MID_CODES,
    ROAM_CODES,
    cohort_ctes,
)

ALL_PLAY_DAYS = "logymd IN (SELECT DISTINCT logymd FROM battle_plays)"


def _share(n: str, total: str) -> str:
    return f"CAST((20000 * {n} + {total}) // (2 * {total}) AS DOUBLE) / 10000"


def _lane_counts(source: str, keys: str) -> str:
    return f"""SELECT {keys},
    COUNT(*) FILTER (WHERE roadsort IN {GOLD_CODES}) AS gold_n,
    COUNT(*) FILTER (WHERE roadsort IN {MID_CODES}) AS mid_n,
    COUNT(*) FILTER (WHERE roadsort IN {ROAM_CODES}) AS roam_n,
    COUNT(*) FILTER (WHERE roadsort IN {JUNGLE_CODES}) AS jungle_n,
    COUNT(*) FILTER (WHERE roadsort IN {EXP_CODES}) AS exp_n,
    COUNT(*) AS total
  FROM {source} GROUP BY {keys}"""


def _shares_select(keys: str) -> str:
    lanes = ", ".join(f"{_share(lane + '_n', 'total')} AS {lane}_lane_pct" for lane in ("gold", "mid", "roam", "jungle", "exp"))
    return f"SELECT {keys}, {lanes}, total AS plays"


HERO_LANE_TREND_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
j AS (SELECT s.*, o.actual_primary FROM shares s JOIN observed o ON s.logymd = o.logymd AND s.heroid = o.heroid),
w AS (SELECT *, LAG(logymd) OVER h AS prev_day, LAG(actual_primary) OVER h AS prev_primary,
        LAG(gold_lane_pct) OVER h AS pg, LAG(mid_lane_pct) OVER h AS pm, LAG(roam_lane_pct) OVER h AS pr,
        LAG(jungle_lane_pct) OVER h AS pj, LAG(exp_lane_pct) OVER h AS pe
      FROM j WINDOW h AS (PARTITION BY heroid ORDER BY logymd))
SELECT logymd, heroid, gold_lane_pct, mid_lane_pct, roam_lane_pct, jungle_lane_pct, exp_lane_pct, actual_primary,
  prev_day, prev_primary, (prev_day IS NOT NULL AND actual_primary <> prev_primary) AS primary_changed,
  gold_lane_pct - pg AS gold_delta, mid_lane_pct - pm AS mid_delta, roam_lane_pct - pr AS roam_delta,
  jungle_lane_pct - pj AS jungle_delta, exp_lane_pct - pe AS exp_delta
FROM w"""

HERO_PICK_RATE_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
d AS (SELECT logymd, COUNT(DISTINCT battleid) AS b FROM clean GROUP BY logymd)
SELECT c.logymd, c.heroid, COUNT(DISTINCT c.battleid) AS battles, COUNT(*) AS plays,
  CAST(COUNT(DISTINCT c.battleid) AS DOUBLE) / MAX(d.b) AS pick_rate
FROM clean c JOIN d ON c.logymd = d.logymd WHERE c.heroid IS NOT NULL GROUP BY c.logymd, c.heroid"""

THRESHOLD_MARGIN_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
t AS (SELECT r1.logymd, r1.heroid, r1.lane AS first_lane, r2.lane AS second_lane, r2.share AS second_share,
        r1.share = r2.share AS tie, r2.share > 0.30 AS secondary_present
      FROM ranking r1 JOIN ranking r2 ON r1.logymd = r2.logymd AND r1.heroid = r2.heroid
      WHERE r1.lane_rank = 1 AND r2.lane_rank = 2)
SELECT * FROM t WHERE abs(CAST(second_share AS DECIMAL(12, 6)) - 0.30) <= 0.02 OR tie"""

HERO_LANE_ENTROPY_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)}
SELECT logymd, heroid,
  -( CASE WHEN gold_n > 0 THEN (gold_n / total) * ln(gold_n / total) ELSE 0 END
   + CASE WHEN mid_n > 0 THEN (mid_n / total) * ln(mid_n / total) ELSE 0 END
   + CASE WHEN roam_n > 0 THEN (roam_n / total) * ln(roam_n / total) ELSE 0 END
   + CASE WHEN jungle_n > 0 THEN (jungle_n / total) * ln(jungle_n / total) ELSE 0 END
   + CASE WHEN exp_n > 0 THEN (exp_n / total) * ln(exp_n / total) ELSE 0 END) AS entropy,
  CAST((gold_n * 10 >= total)::INT + (mid_n * 10 >= total)::INT + (roam_n * 10 >= total)::INT
     + (jungle_n * 10 >= total)::INT + (exp_n * 10 >= total)::INT AS INTEGER) AS lanes_used,
  ((gold_n * 10 >= total)::INT + (mid_n * 10 >= total)::INT + (roam_n * 10 >= total)::INT
     + (jungle_n * 10 >= total)::INT + (exp_n * 10 >= total)::INT) >= 3 AS flex
FROM counts WHERE total >= 10"""

RANK_BAND_LANE_SHARES_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
b AS (SELECT *, CASE WHEN minranklevel <= 20 THEN '16-20' WHEN minranklevel <= 30 THEN '21-30' ELSE '31+' END AS rank_band FROM clean),
c AS ({_lane_counts('b', 'logymd, heroid, rank_band')})
{_shares_select('logymd, heroid, rank_band')} FROM c WHERE total >= 10"""

MODE_LANE_SHARES_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
c AS ({_lane_counts('clean', 'logymd, heroid, realpvptype')})
{_shares_select('logymd, heroid, realpvptype')} FROM c WHERE total >= 10"""

ZONE_LANE_SHARES_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
c AS (SELECT logymd, zoneid, COUNT(DISTINCT heroid) AS heroes,
    COUNT(*) FILTER (WHERE roadsort IN {GOLD_CODES}) AS gold_n, COUNT(*) FILTER (WHERE roadsort IN {MID_CODES}) AS mid_n,
    COUNT(*) FILTER (WHERE roadsort IN {ROAM_CODES}) AS roam_n, COUNT(*) FILTER (WHERE roadsort IN {JUNGLE_CODES}) AS jungle_n,
    COUNT(*) FILTER (WHERE roadsort IN {EXP_CODES}) AS exp_n, COUNT(*) AS total
  FROM clean GROUP BY logymd, zoneid)
SELECT logymd, zoneid, total AS plays, heroes,
  {_share('gold_n', 'total')} AS gold_lane_pct, {_share('mid_n', 'total')} AS mid_lane_pct,
  {_share('roam_n', 'total')} AS roam_lane_pct, {_share('jungle_n', 'total')} AS jungle_lane_pct,
  {_share('exp_n', 'total')} AS exp_lane_pct
FROM c"""

ACCOUNT_MAIN_LANE_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
c AS (SELECT accountid, COUNT(DISTINCT heroid) AS heroes,
    COUNT(*) FILTER (WHERE roadsort IN {GOLD_CODES}) AS gold_n, COUNT(*) FILTER (WHERE roadsort IN {MID_CODES}) AS mid_n,
    COUNT(*) FILTER (WHERE roadsort IN {ROAM_CODES}) AS roam_n, COUNT(*) FILTER (WHERE roadsort IN {JUNGLE_CODES}) AS jungle_n,
    COUNT(*) FILTER (WHERE roadsort IN {EXP_CODES}) AS exp_n, COUNT(*) AS plays
  FROM clean WHERE accountid IS NOT NULL GROUP BY accountid),
m AS (SELECT *, greatest(gold_n, mid_n, roam_n, jungle_n, exp_n) AS top FROM c)
SELECT accountid, plays,
  CASE WHEN gold_n = top THEN '金币路' WHEN mid_n = top THEN '中路' WHEN roam_n = top THEN '游走'
       WHEN jungle_n = top THEN '打野' ELSE '经验路' END AS main_lane,
  CAST(top AS DOUBLE) / plays AS main_share, heroes
FROM m"""

_LANE_LONG = """
  SELECT logymd, heroid, '金币路' AS lane, gold_n AS n FROM counts
  UNION ALL SELECT logymd, heroid, '中路', mid_n FROM counts
  UNION ALL SELECT logymd, heroid, '游走', roam_n FROM counts
  UNION ALL SELECT logymd, heroid, '打野', jungle_n FROM counts
  UNION ALL SELECT logymd, heroid, '经验路', exp_n FROM counts"""

TOP_HEROES_PER_LANE_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
l AS ({_LANE_LONG}),
r AS (SELECT *, SUM(n) OVER (PARTITION BY logymd, lane) AS lane_total FROM l),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY logymd, lane ORDER BY n DESC, heroid ASC NULLS LAST) AS place FROM r WHERE n > 0)
SELECT logymd, lane, CAST(place AS INTEGER) AS lane_place, heroid, n AS plays, CAST(n AS DOUBLE) / lane_total AS lane_share
FROM p WHERE place <= 5"""

LANE_SHARE_INTERVALS_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
l AS ({_LANE_LONG}),
s AS (SELECT l.logymd, l.heroid, l.lane, c.total AS n_total, l.n, CAST(l.n AS DOUBLE) / c.total AS p
      FROM l JOIN counts c ON l.logymd = c.logymd AND l.heroid = c.heroid WHERE c.total >= 10 AND c.heroid IS NOT NULL)
SELECT logymd, heroid, lane, n_total AS plays, {_share('n', 'n_total')} AS share,
  (p + 1.96 * 1.96 / (2 * n_total)) / (1 + 1.96 * 1.96 / n_total)
    - 1.96 * sqrt(p * (1 - p) / n_total + 1.96 * 1.96 / (4 * n_total * n_total)) / (1 + 1.96 * 1.96 / n_total) AS low,
  (p + 1.96 * 1.96 / (2 * n_total)) / (1 + 1.96 * 1.96 / n_total)
    + 1.96 * sqrt(p * (1 - p) / n_total + 1.96 * 1.96 / (4 * n_total * n_total)) / (1 + 1.96 * 1.96 / n_total) AS high
FROM s"""

ACCOUNT_HERO_POOL_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
p AS (SELECT accountid, heroid, COUNT(*) AS n FROM eligible WHERE accountid IS NOT NULL GROUP BY accountid, heroid),
t AS (SELECT accountid, heroid, n, ROW_NUMBER() OVER (PARTITION BY accountid ORDER BY n DESC, heroid) AS r
      FROM p WHERE heroid IS NOT NULL)
SELECT a.accountid, a.plays, a.heroes, t.heroid AS top_hero, CAST(t.n AS DOUBLE) / a.plays AS top_share
FROM (SELECT accountid, SUM(n)::BIGINT AS plays, COUNT(heroid) AS heroes FROM p GROUP BY accountid) a
LEFT JOIN t ON a.accountid = t.accountid AND t.r = 1"""

LANE_CODE_MIX_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
c AS (SELECT logymd, roadsort, COUNT(*) AS plays,
        CASE WHEN roadsort IN {GOLD_CODES} THEN '金币路' WHEN roadsort IN {MID_CODES} THEN '中路'
             WHEN roadsort IN {ROAM_CODES} THEN '游走' WHEN roadsort IN {JUNGLE_CODES} THEN '打野'
             WHEN roadsort IN {EXP_CODES} THEN '经验路' END AS lane
      FROM clean GROUP BY logymd, roadsort)
SELECT logymd, roadsort, lane, plays, CAST(plays AS DOUBLE) / SUM(plays) OVER (PARTITION BY logymd, lane) AS lane_fraction FROM c"""

SHARE_ROUNDING_RESIDUE_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
u AS (SELECT logymd, heroid,
        (20000 * gold_n + total) // (2 * total) + (20000 * mid_n + total) // (2 * total)
        + (20000 * roam_n + total) // (2 * total) + (20000 * jungle_n + total) // (2 * total)
        + (20000 * exp_n + total) // (2 * total) AS units
      FROM counts WHERE total >= 10 AND heroid IS NOT NULL)
SELECT logymd, heroid, CAST(units AS DOUBLE) / 10000 AS share_sum FROM u WHERE units <> 10000"""

HERO_SUPPORT_DROPS_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
days AS (SELECT DISTINCT logymd FROM battle_plays),
prev AS (SELECT strftime(CAST(logymd AS DATE) + 1, '%Y-%m-%d') AS logymd, heroid, total AS plays_before
         FROM counts WHERE total >= 10 AND heroid IS NOT NULL)
SELECT p.logymd, p.heroid, p.plays_before, COALESCE(c.total, 0) AS plays_now
FROM prev p JOIN days d ON p.logymd = d.logymd
LEFT JOIN counts c ON c.logymd = p.logymd AND c.heroid = p.heroid
WHERE COALESCE(c.total, 0) < 10"""

HERO_PLAY_CONCENTRATION_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
r AS (SELECT logymd, heroid, total, ROW_NUMBER() OVER (PARTITION BY logymd ORDER BY total DESC, heroid) AS place
      FROM counts WHERE heroid IS NOT NULL),
d AS (SELECT logymd, SUM(total)::BIGINT AS plays, COUNT(heroid) AS heroes FROM counts GROUP BY logymd)
SELECT d.logymd, d.plays, d.heroes,
  (SELECT heroid FROM r WHERE r.logymd = d.logymd AND place = 1) AS top_hero,
  CAST((SELECT total FROM r WHERE r.logymd = d.logymd AND place = 1) AS DOUBLE) / d.plays AS top_share,
  CAST((SELECT SUM(total) FROM r WHERE r.logymd = d.logymd AND place <= 10) AS DOUBLE) / d.plays AS top10_share
FROM d"""

BATTLE_LANE_COMPOSITION_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)}
SELECT logymd, battleid, COUNT(*) AS plays,
  COUNT(*) FILTER (WHERE roadsort IN {GOLD_CODES}) AS gold, COUNT(*) FILTER (WHERE roadsort IN {MID_CODES}) AS mid,
  COUNT(*) FILTER (WHERE roadsort IN {ROAM_CODES}) AS roam, COUNT(*) FILTER (WHERE roadsort IN {JUNGLE_CODES}) AS jungle,
  COUNT(*) FILTER (WHERE roadsort IN {EXP_CODES}) AS exp
FROM clean GROUP BY logymd, battleid"""

COHORT_EFFECT_SQL = f"""WITH {cohort_ctes(DEFAULT_DAY_FILTER)},
ec AS ({_lane_counts('eligible', 'logymd, heroid')}),
es AS ({_shares_select('logymd, heroid')} FROM ec WHERE total >= 10),
el AS (SELECT logymd, heroid, 1 AS tie, '金币路' AS lane, gold_lane_pct AS share FROM es
  UNION ALL SELECT logymd, heroid, 2, '中路', mid_lane_pct FROM es
  UNION ALL SELECT logymd, heroid, 3, '游走', roam_lane_pct FROM es
  UNION ALL SELECT logymd, heroid, 4, '打野', jungle_lane_pct FROM es
  UNION ALL SELECT logymd, heroid, 5, '经验路', exp_lane_pct FROM es),
ep AS (SELECT logymd, heroid, lane FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY logymd, heroid ORDER BY share DESC, tie) AS r FROM el) WHERE r = 1),
cs AS ({_shares_select('logymd, heroid')} FROM counts),
cl AS (SELECT logymd, heroid, 1 AS tie, '金币路' AS lane, gold_lane_pct AS share FROM cs
  UNION ALL SELECT logymd, heroid, 2, '中路', mid_lane_pct FROM cs
  UNION ALL SELECT logymd, heroid, 3, '游走', roam_lane_pct FROM cs
  UNION ALL SELECT logymd, heroid, 4, '打野', jungle_lane_pct FROM cs
  UNION ALL SELECT logymd, heroid, 5, '经验路', exp_lane_pct FROM cs),
cp AS (SELECT logymd, heroid, lane FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY logymd, heroid ORDER BY share DESC, tie) AS r FROM cl) WHERE r = 1)
SELECT es.logymd, es.heroid, es.plays AS eligible_plays, COALESCE(cs.plays, 0) AS clean, ep.lane AS primary_eligible,
  CASE WHEN cs.plays >= 10 THEN cp.lane END AS primary_clean,
  CASE WHEN cs.plays >= 10 THEN greatest(abs(es.gold_lane_pct - cs.gold_lane_pct), abs(es.mid_lane_pct - cs.mid_lane_pct),
    abs(es.roam_lane_pct - cs.roam_lane_pct), abs(es.jungle_lane_pct - cs.jungle_lane_pct), abs(es.exp_lane_pct - cs.exp_lane_pct)) END AS max_shift
FROM es JOIN ep ON es.logymd = ep.logymd AND es.heroid IS NOT DISTINCT FROM ep.heroid
LEFT JOIN cs ON es.logymd = cs.logymd AND es.heroid IS NOT DISTINCT FROM cs.heroid
LEFT JOIN cp ON es.logymd = cp.logymd AND es.heroid IS NOT DISTINCT FROM cp.heroid"""

HERO_PAIR_COOCCURRENCE_SQL = f"""WITH {cohort_ctes(ALL_PLAY_DAYS)},
s AS (SELECT DISTINCT logymd, battleid, heroid FROM clean WHERE heroid IS NOT NULL),
b AS (SELECT logymd, COUNT(DISTINCT battleid) AS n FROM clean GROUP BY logymd),
h AS (SELECT logymd, heroid, COUNT(*) AS n FROM s GROUP BY logymd, heroid),
p AS (SELECT x.logymd, x.heroid AS hero_a, y.heroid AS hero_b, COUNT(*) AS battles
      FROM s x JOIN s y ON x.logymd = y.logymd AND x.battleid = y.battleid AND x.heroid < y.heroid
      GROUP BY x.logymd, x.heroid, y.heroid)
SELECT p.logymd, p.hero_a, p.hero_b, p.battles, CAST(p.battles * b.n AS DOUBLE) / (ha.n * hb.n) AS lift
FROM p JOIN b ON p.logymd = b.logymd
JOIN h ha ON p.logymd = ha.logymd AND p.hero_a = ha.heroid
JOIN h hb ON p.logymd = hb.logymd AND p.hero_b = hb.heroid"""
