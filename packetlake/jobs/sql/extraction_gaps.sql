WITH points AS (SELECT DISTINCT app_code, owner_code, event_code, data_source, unnest([condition_stime, condition_etime]) AS moment FROM extract_log),
steps AS (SELECT *, lead(moment) OVER (PARTITION BY app_code, owner_code, event_code, data_source ORDER BY moment) AS upto FROM points),
bare AS (
  SELECT * FROM steps s WHERE upto IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM extract_log l WHERE l.app_code = s.app_code AND l.owner_code = s.owner_code AND l.event_code = s.event_code
      AND l.data_source = s.data_source AND l.status = 1 AND l.condition_stime <= s.moment AND l.condition_etime >= s.upto)),
runs AS (SELECT *, moment IS DISTINCT FROM lag(upto) OVER (PARTITION BY app_code, owner_code, event_code, data_source ORDER BY moment) AS fresh FROM bare),
numbered AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY app_code, owner_code, event_code, data_source ORDER BY moment) AS n FROM runs),
gaps AS (SELECT app_code, owner_code, event_code, data_source, n, min(moment) AS gap_start, max(upto) AS gap_end FROM numbered GROUP BY ALL)
SELECT g.app_code, g.owner_code, g.event_code, g.data_source, gap_start, gap_end, count(l.id) AS failed_slices,
       count(l.id) FILTER (coalesce(l.retry, 0) >= 3) AS exhausted_slices
FROM gaps g LEFT JOIN extract_log l ON l.app_code = g.app_code AND l.owner_code = g.owner_code AND l.event_code = g.event_code
  AND l.data_source = g.data_source AND l.status <= 0 AND l.condition_stime < l.condition_etime AND l.condition_stime < gap_end AND l.condition_etime > gap_start
GROUP BY ALL
