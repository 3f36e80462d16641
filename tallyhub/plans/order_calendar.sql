-- One row per day from the first to the last order date.
WITH b AS (SELECT MIN(CAST(order_date AS DATE)) AS lo, MAX(CAST(order_date AS DATE)) AS hi FROM order_headers),
d AS (SELECT CAST(x AS DATE) AS date_value FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(x))
SELECT CAST(date_diff('day', (SELECT lo FROM b), date_value) + 1 AS BIGINT) AS date_id, date_value,
       CAST(dayofweek(date_value) + 1 AS INTEGER) AS day_of_week,
       CAST((dayofyear(date_value) + dayofweek(date_trunc('year', date_value)) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(month(date_value) AS INTEGER) AS month, CAST(quarter(date_value) AS INTEGER) AS quarter,
       CAST(year(date_value) AS INTEGER) AS year
FROM d
