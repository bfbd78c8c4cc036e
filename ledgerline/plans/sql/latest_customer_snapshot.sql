-- Newest CRM record per customer landed by 2024-06-30.
SELECT customer_id, customer_name, email, city, loyalty_tier, updated_at, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST,
         updated_at DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST,
         city DESC NULLS LAST, loyalty_tier DESC NULLS LAST) AS rn
  FROM crm_extracts
  WHERE customer_id IS NOT NULL AND landed_at < TIMESTAMP '2024-07-01 00:00:00'
) WHERE rn = 1
