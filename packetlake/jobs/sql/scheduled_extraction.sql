WITH newest AS (SELECT max(condition_etime) AS t FROM extract_log),
runs AS (SELECT n, t + to_minutes(m) AS now FROM newest, (VALUES (1, 10), (2, 180), (3, 360)) r(n, m)),
feeds AS (SELECT app_code, owner_code, event_code, data_source, max(condition_etime) AS w FROM extract_log WHERE status = 1 GROUP BY ALL),
spans AS (SELECT f.* EXCLUDE (w), coalesce((SELECT now - INTERVAL 2 SECOND FROM runs b WHERE b.n = r.n - 1), w) AS w, now - INTERVAL 2 SECOND AS stop FROM feeds f, runs r),
steps AS (SELECT *, unnest(range(CAST(ceil(epoch(stop - w) / 3600) AS BIGINT))) AS k FROM spans WHERE w < stop),
slices AS (
  SELECT app_code, owner_code, event_code, data_source, w + to_hours(CAST(k AS INTEGER)) - INTERVAL 360 SECOND AS condition_stime,
         least(w + to_hours(CAST(k + 1 AS INTEGER)), stop) AS condition_etime, 0 AS retry, row_number() OVER () AS slice FROM steps
  UNION ALL
  SELECT app_code, owner_code, event_code, data_source, condition_stime, condition_etime, coalesce(retry, 0) + 1, -row_number() OVER () FROM extract_log l
  WHERE status <= 0 AND coalesce(retry, 0) < 3
    AND EXISTS (SELECT 1 FROM runs WHERE l.create_time >= now - INTERVAL 120 MINUTE AND l.create_time <= now - INTERVAL 3 MINUTE)),
facts AS (
  SELECT 'sk_bill' AS event, unique_id, app_code, owner_code, money, create_time AS moment, landed_at FROM ledger
  UNION ALL SELECT 'sk_redbonus', unique_id, app_code, owner_code, money, create_time, landed_at FROM packets
  UNION ALL SELECT 'sk_redbonus_grab', unique_id, app_code, owner_code, money, create_time, landed_at FROM grabs),
states AS (
  SELECT 'sk_user_baseinfo' AS event, unique_id, app_code, owner_code, last_update_time AS moment, landed_at FROM members
  UNION ALL SELECT 'sk_finance_cash_draws', unique_id, app_code, owner_code, last_update_time, landed_at FROM cash_draws
  UNION ALL SELECT 'sk_finance_recharge', unique_id, app_code, owner_code, last_update_time, landed_at FROM recharge_orders),
held AS (
  SELECT event, app_code, owner_code, moment FROM facts
  QUALIFY row_number() OVER (PARTITION BY event, unique_id ORDER BY landed_at NULLS FIRST, money NULLS FIRST, app_code, owner_code, moment) = 1
  UNION ALL
  SELECT event, app_code, owner_code, moment FROM states
  QUALIFY row_number() OVER (PARTITION BY event, unique_id ORDER BY moment DESC, landed_at DESC NULLS LAST, app_code DESC, owner_code DESC) = 1)
SELECT s.app_code, s.owner_code, s.event_code, s.data_source, condition_stime, condition_etime, count(moment) AS data_count,
       1 AS status, CAST(retry AS INTEGER) AS retry
FROM slices s LEFT JOIN held h ON h.event = s.event_code AND h.app_code = s.app_code AND h.owner_code = s.owner_code AND moment >= condition_stime AND moment < condition_etime
GROUP BY slice, s.app_code, s.owner_code, s.event_code, s.data_source, condition_stime, condition_etime, retry
