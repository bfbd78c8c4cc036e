-- Stock counts that don't follow from the previous count and the movements since, day by day.
WITH record AS (
  SELECT * FROM stock_snapshots
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date
    ORDER BY landed_at DESC, stock_on_hand DESC NULLS LAST, units_received DESC NULLS LAST,
             units_dispatched DESC NULLS LAST, reorder_threshold DESC NULLS LAST) = 1
), pair AS (
  SELECT c.product_id, c.warehouse_id, c.snapshot_date, c.stock_on_hand, p.snapshot_date AS previous_date,
         p.stock_on_hand AS previous_stock
  FROM record c JOIN record p ON p.product_id = c.product_id AND p.warehouse_id = c.warehouse_id
    AND p.snapshot_date < c.snapshot_date AND p.stock_on_hand IS NOT NULL
  WHERE c.stock_on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.product_id, c.warehouse_id, c.snapshot_date
                             ORDER BY p.snapshot_date DESC) = 1
), checked AS (
  SELECT pair.product_id, pair.warehouse_id, pair.snapshot_date, pair.stock_on_hand, previous_date,
         previous_stock, count(m.units_received + m.units_dispatched) = pair.snapshot_date - previous_date AS complete,
         previous_stock + sum(m.units_received) - sum(m.units_dispatched) AS expected
  FROM pair JOIN record m ON m.product_id = pair.product_id AND m.warehouse_id = pair.warehouse_id
    AND m.snapshot_date > previous_date AND m.snapshot_date <= pair.snapshot_date
  GROUP BY pair.product_id, pair.warehouse_id, pair.snapshot_date, pair.stock_on_hand, previous_date, previous_stock
)
SELECT product_id, warehouse_id, snapshot_date, previous_date, previous_stock, stock_on_hand,
       CASE WHEN complete THEN expected::BIGINT END, CASE WHEN complete THEN (stock_on_hand - expected)::BIGINT END,
       CASE WHEN complete THEN 'broken' ELSE 'unverifiable' END
FROM checked WHERE NOT complete OR stock_on_hand != expected
