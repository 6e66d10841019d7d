SELECT order_id, u AS updated_at, loaded_at, source_file, CAST(load_day - u AS INTEGER) AS lateness_days
FROM typed WHERE u IS NOT NULL AND load_day - u > 30
