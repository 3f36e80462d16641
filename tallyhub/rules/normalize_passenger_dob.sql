-- Typed-in birth dates as dates; blank is 1900-01-01, other text is invalid.
WITH p AS (SELECT passenger_id, dob, trim(dob) AS t FROM passengers),
d AS (
  SELECT passenger_id, dob, t,
         CASE WHEN t = '' THEN DATE '1900-01-01'
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(t, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(t, '%m/%d/%Y') AS DATE)
              WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(t, '%m-%d-%Y') AS DATE)
         END AS dob_date
  FROM p)
SELECT passenger_id, dob_date, (dob IS NULL OR t = '' OR dob_date IS NOT NULL) AS dob_valid FROM d
