-- Shipped units of orders beside dispatched units of warehouses.
WITH landed AS (
  SELECT * FROM order_feed WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00'
), valid AS (
  SELECT * FROM landed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_updated_at DESC NULLS LAST,
         event_id DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
  FROM valid
), catalogue AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
         unit_price_standard DESC NULLS LAST, product_name DESC NULLS LAST,
         category DESC NULLS LAST, sub_category DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM catalogue_snapshots
  WHERE landed_at = (SELECT max(landed_at) FROM catalogue_snapshots
                     WHERE landed_at < TIMESTAMP '2024-07-01 00:00:00')
), silver AS (
SELECT l.order_id, l.event_id, l.customer_id, l.product_id, l.warehouse_id,
       CAST(strptime(l.order_date, '%Y-%m-%d') AS DATE) AS order_date,
       CASE WHEN regexp_full_match(l.delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(l.delivery_date, '%Y-%m-%d') AS DATE) END AS delivery_date,
       l.quantity, l.unit_price, CAST(l.unit_price * 1.27 AS DECIMAL(14,4)) AS unit_price_usd,
       CAST(coalesce(l.discount, 0) AS DECIMAL(5,2)) AS discount,
       coalesce(l.order_status, 'UNKNOWN') AS order_status, l.order_updated_at,
       c.category, c.sub_category, c.unit_price_standard, DATE '2024-06-30' AS load_date
FROM latest l LEFT JOIN catalogue c ON c.product_id = l.product_id AND c.rn = 1
WHERE l.rn = 1
), shipped AS (
  SELECT order_id, min(order_updated_at) AS shipped_at FROM order_feed
  WHERE upper(trim(order_status)) = 'SHIPPED' AND order_updated_at IS NOT NULL GROUP BY order_id
), sold AS (
  SELECT date_trunc('month', shipped_at)::DATE AS month, product_id, warehouse_id, count(*) AS orders_shipped,
         sum(quantity) AS units_shipped
  FROM silver JOIN shipped USING (order_id) GROUP BY ALL
), record AS (
  SELECT * FROM stock_snapshots
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, snapshot_date
    ORDER BY landed_at DESC, stock_on_hand DESC NULLS LAST, units_received DESC NULLS LAST,
             units_dispatched DESC NULLS LAST, reorder_threshold DESC NULLS LAST) = 1
), sent AS (
  SELECT date_trunc('month', snapshot_date)::DATE AS month, product_id, warehouse_id, count(*) AS stock_days,
         coalesce(sum(units_dispatched), 0) AS units_dispatched
  FROM record GROUP BY ALL
)
SELECT coalesce(a.month, b.month), coalesce(a.product_id, b.product_id), coalesce(a.warehouse_id, b.warehouse_id),
       coalesce(orders_shipped, 0)::BIGINT, coalesce(units_shipped, 0)::BIGINT, coalesce(stock_days, 0)::BIGINT,
       coalesce(units_dispatched, 0)::BIGINT, (coalesce(units_dispatched, 0) - coalesce(units_shipped, 0))::BIGINT
FROM sold a FULL JOIN sent b ON a.month = b.month AND a.product_id = b.product_id
  AND a.warehouse_id IS NOT DISTINCT FROM b.warehouse_id
