-- Procedure keys: ids staged by 2023-01-01 06:00 first, then the rest, each in id order.
WITH first_seen AS (
    SELECT procedure_id, min(load_timestamp) AS first_ts FROM procedures_raw
    WHERE procedure_id IS NOT NULL GROUP BY procedure_id
),
old AS (
    SELECT procedure_id, CAST(row_number() OVER (ORDER BY procedure_id) AS BIGINT) AS procedure_key, false AS is_new
    FROM first_seen WHERE first_ts <= TIMESTAMP '2023-01-01 06:00:00'
)
SELECT * FROM old
UNION ALL
SELECT procedure_id, CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY procedure_id) AS BIGINT), true
FROM first_seen WHERE first_ts > TIMESTAMP '2023-01-01 06:00:00'
