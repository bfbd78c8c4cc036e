-- Newest stock full load landed by 2024-06-30, one row per product and warehouse.
SELECT product_id, warehouse_id, snapshot_date, stock_on_hand, reorder_threshold,
       units_received, units_dispatched, DATE '2024-06-30' AS load_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY
         snapshot_date DESC NULLS LAST, stock_on_hand DESC NULLS LAST,
         units_received DESC NULLS LAST, units_dispatched DESC NULLS LAST,
         reorder_threshold DESC NULLS LAST) AS rn
  FROM stock_snapshots
  WHERE landed_at = (SELECT max(landed_at) FROM stock_snapshots
                     WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00')
) WHERE rn = 1
