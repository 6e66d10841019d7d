SELECT load_day, reason, CAST(count(*) AS BIGINT) AS rows FROM quarantine GROUP BY load_day, reason
