-- The tracked systems keyed by their preset order.
SELECT CAST(key_order AS INTEGER) AS system_id, system_name, system_category, full_name, description
FROM system_labels
