-- Unit boundaries crossed from admission to discharge.
SELECT admission_id, admission_date, discharge_date,
       CAST(date_diff('second', date_trunc('second', admission_date), date_trunc('second', discharge_date)) AS BIGINT) AS seconds_crossed,
       CAST(date_diff('minute', date_trunc('minute', admission_date), date_trunc('minute', discharge_date)) AS BIGINT) AS minutes_crossed,
       CAST(date_diff('hour', date_trunc('hour', admission_date), date_trunc('hour', discharge_date)) AS BIGINT) AS hours_crossed,
       CAST(date_diff('day', CAST(admission_date AS DATE), CAST(discharge_date AS DATE)) AS BIGINT) AS days_crossed,
       CAST((year(discharge_date) * 12 + month(discharge_date)) - (year(admission_date) * 12 + month(admission_date)) AS BIGINT) AS months_crossed,
       CAST(year(discharge_date) - year(admission_date) AS BIGINT) AS years_crossed
FROM admissions_raw
WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL
