-- Event ids landed more than once.
WITH distinct_rows AS (
  SELECT event_id, run_id, landed_at, count(*) AS n FROM order_feed GROUP BY ALL
)
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(DISTINCT run_id) AS runs,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed) d
                      WHERE d.event_id = x.event_id) AS BIGINT) AS exact_repeats
FROM distinct_rows x GROUP BY event_id HAVING sum(n) > 1
