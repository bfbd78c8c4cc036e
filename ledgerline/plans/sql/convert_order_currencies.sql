-- Orders in US dollars at the last rate known for their order date.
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
), placed AS (
  SELECT s.*, coalesce(nullif(upper(trim(c.currency)), ''), 'GBP') AS currency
  FROM silver s LEFT JOIN order_currencies c ON c.order_id = s.order_id
), rated AS (
  SELECT p.*, CASE WHEN p.currency != 'USD' THEN r.rate_date END AS rate_date,
         CASE WHEN p.currency = 'USD' THEN 1 ELSE r.usd_rate END::DECIMAL(12,6) AS usd_rate
  FROM placed p LEFT JOIN exchange_rates r ON r.currency = p.currency AND r.usd_rate IS NOT NULL
    AND r.rate_date <= p.order_date
  QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY r.rate_date DESC NULLS LAST,
                             r.published_at DESC NULLS LAST) = 1
)
SELECT order_id, order_date, currency, rate_date, usd_rate,
       round(quantity::DECIMAL(9,0) * unit_price * usd_rate, 2)::DECIMAL(30,2),
       round((quantity::DECIMAL(9,0) * unit_price * usd_rate)::DECIMAL(28,8) * (1 - discount), 2)::DECIMAL(30,2)
FROM rated
