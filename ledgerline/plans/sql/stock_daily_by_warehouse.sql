-- Daily stock per warehouse from one record per (product, warehouse, day).
WITH records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY
           landed_at DESC NULLS LAST, snapshot_date DESC NULLS LAST, stock_on_hand DESC NULLS LAST,
           units_received DESC NULLS LAST, units_dispatched DESC NULLS LAST,
           reorder_threshold DESC NULLS LAST) AS rn
    FROM stock_snapshots) WHERE rn = 1
)
SELECT warehouse_id, snapshot_date, CAST(coalesce(sum(stock_on_hand), 0) AS BIGINT)
       AS stock_on_hand_total, count(*) AS pairs,
       count(*) FILTER (WHERE stock_on_hand IS NOT NULL AND reorder_threshold IS NOT NULL
                        AND stock_on_hand <= reorder_threshold) AS below_threshold
FROM records GROUP BY warehouse_id, snapshot_date
