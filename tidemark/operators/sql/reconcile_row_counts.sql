SELECT r.load_day, CAST(r.n AS BIGINT) AS raw_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS staged_rows,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quarantined_rows, r.n = coalesce(s.n, 0) + coalesce(q.n, 0) AS balanced
FROM (SELECT load_day, count(*) AS n FROM typed GROUP BY load_day) r
LEFT JOIN (SELECT load_day, count(*) AS n FROM staged GROUP BY load_day) s ON r.load_day = s.load_day
LEFT JOIN (SELECT load_day, count(*) AS n FROM quarantine GROUP BY load_day) q ON r.load_day = q.load_day
