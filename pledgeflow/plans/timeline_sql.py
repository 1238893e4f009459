"""DuckDB statements stating what the launch-day reports return, used to test them."""

from __future__ import annotations

from pledgeflow.plans.campaigns_sql import _COUNTRY, _int

# Every launch compared with every other campaign, one by one.
LAUNCH_FEATURES = f"""
WITH finished AS (
       SELECT project_id, coalesce({_COUNTRY}, 'unknown') AS country, {_int('launched_at', 'BIGINT')} AS t,
              {_int('deadline', 'BIGINT')} AS deadline, {_int('state_changed_at', 'BIGINT')} AS changed,
              {_int('final_status')} AS status
       FROM campaigns),
     every AS (
       SELECT project_id, country, t, deadline FROM finished
       UNION ALL
       SELECT project_id, coalesce({_COUNTRY}, 'unknown'), {_int('launched_at', 'BIGINT')}, {_int('deadline', 'BIGINT')}
       FROM open_campaigns),
     moments AS (SELECT DISTINCT project_id, country, t FROM every WHERE t IS NOT NULL),
     live AS (
       SELECT m.project_id, m.country, m.t, count(DISTINCT o.project_id) AS live
       FROM moments m LEFT JOIN every o ON o.project_id <> m.project_id AND o.t <= m.t AND m.t < o.deadline
       GROUP BY ALL),
     ended AS (
       SELECT m.project_id, m.country, m.t, count(DISTINCT o.project_id) AS decided,
              count(DISTINCT o.project_id) FILTER (WHERE o.status = 1) AS funded
       FROM moments m LEFT JOIN finished o
         ON o.project_id <> m.project_id AND o.country = m.country AND o.status IN (0, 1) AND o.changed < m.t
       GROUP BY ALL)
SELECT e.project_id, e.t AS launched_at, live, decided, funded
FROM every e LEFT JOIN live USING (project_id, country, t) LEFT JOIN ended USING (project_id, country, t)"""
