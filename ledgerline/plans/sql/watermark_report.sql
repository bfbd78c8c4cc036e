-- Control rows in execution order.
SELECT CAST(row_number() OVER (ORDER BY execution_order, control_id) AS INTEGER) AS position,
       source_system, load_frequency, last_watermark_value, is_active, updated_at
FROM source_control
