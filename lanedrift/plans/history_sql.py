"""SQL statements of what the run-log and published-table jobs compute, for cross-checking."""

from __future__ import annotations

_OK = "(finished_at IS NOT NULL AND lower(trim(status, ' \t\n\r')) IN ('ok', 'success'))"

RUN_HISTORY_SQL = f"""WITH r AS (SELECT *, {_OK} AS ok FROM run_log),
l AS (SELECT logymd, finished_at, rows_written,
        ROW_NUMBER() OVER (PARTITION BY logymd ORDER BY finished_at DESC, run_id DESC) AS k FROM r WHERE ok)
SELECT r.logymd, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE ok) AS successes,
  COUNT(*) FILTER (WHERE lower(trim(status, ' \t\n\r')) = 'failed') AS failures,
  MAX(l.finished_at) AS last_success_at, MAX(l.rows_written) AS last_rows
FROM r LEFT JOIN l ON r.logymd = l.logymd AND l.k = 1
GROUP BY r.logymd"""

RERUN_PENDING_DAYS_SQL = f"""WITH days AS (
  SELECT strftime(d, '%Y-%m-%d') AS logymd FROM range(DATE '2026-03-16', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
), r AS (SELECT *, {_OK} AS ok FROM run_log),
last AS (SELECT logymd, lower(trim(status, ' \t\n\r')) AS last_status,
           ROW_NUMBER() OVER (PARTITION BY logymd ORDER BY started_at DESC, run_id DESC) AS k FROM r),
per_day AS (SELECT logymd, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE ok) AS oks FROM r GROUP BY logymd),
plays AS (SELECT logymd, COUNT(*) AS plays FROM battle_plays GROUP BY logymd)
SELECT d.logymd, COALESCE(p.attempts, 0) AS attempts, l.last_status, COALESCE(pl.plays, 0) AS plays
FROM days d LEFT JOIN per_day p ON d.logymd = p.logymd
LEFT JOIN last l ON d.logymd = l.logymd AND l.k = 1
LEFT JOIN plays pl ON d.logymd = pl.logymd
WHERE COALESCE(p.oks, 0) = 0"""

PUBLISHED_DAY_SUMMARY_SQL = """SELECT logymd, COUNT(*) AS rows, COUNT(DISTINCT heroid) AS heroes,
  COUNT(*) FILTER (WHERE config_primary_route IS NULL) AS unconfigured,
  COUNT(*) FILTER (WHERE contains(reason, '主路(') AND contains(reason, '副路(')) AS both_differ,
  MAX(published_at) AS last_published
FROM published_diffs GROUP BY logymd"""
