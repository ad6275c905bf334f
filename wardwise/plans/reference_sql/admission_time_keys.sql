-- Calendar and quarter-hour keys and stay length of every staged admission row.
SELECT admission_id,
       CAST(strftime(admission_date, '%Y%m%d') AS INTEGER) AS admission_date_key,
       CAST(hour(admission_date) * 100 + minute(admission_date) - minute(admission_date) % 15 AS INTEGER) AS admission_time_key,
       CAST(strftime(discharge_date, '%Y%m%d') AS INTEGER) AS discharge_date_key,
       CAST(hour(discharge_date) * 100 + minute(discharge_date) - minute(discharge_date) % 15 AS INTEGER) AS discharge_time_key,
       CAST(date_diff('day', CAST(admission_date AS DATE), CAST(discharge_date AS DATE)) AS INTEGER) AS length_of_stay_days
FROM admissions_raw
