-- The ten products that most buyers of each product bought too, guest checkout left out.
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
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM latest WHERE rn = 1 AND customer_id <> 'CU0000000001'
), buyers AS (
  SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL
), common AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id
         ORDER BY common_buyers DESC, related_product_id)::INT AS rank,
       related_product_id, common_buyers, buyers, common_buyers / buyers AS share
FROM common JOIN buyers USING (product_id)
QUALIFY rank <= 10
