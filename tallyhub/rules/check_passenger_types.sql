-- Passenger rows with the names of columns that break their declared type or length.
WITH p AS (
  SELECT *, trim(dob) AS t,
         CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(trim(dob), '%Y-%m-%d')
              WHEN regexp_full_match(trim(dob), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN TRY_STRPTIME(trim(dob), '%m/%d/%Y')
              WHEN regexp_full_match(trim(dob), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(trim(dob), '%m-%d-%Y')
         END AS parsed
  FROM passengers)
SELECT passenger_id,
       list_filter([
         CASE WHEN length(address.city) > 20 THEN 'city' END,
         CASE WHEN length(address.country) > 20 THEN 'country' END,
         CASE WHEN NOT (dob IS NULL OR t = '' OR parsed IS NOT NULL) THEN 'dob' END,
         CASE WHEN length(email) > 40 THEN 'email' END,
         CASE WHEN length(first_name) > 40 THEN 'first_name' END,
         CASE WHEN length(last_name) > 40 THEN 'last_name' END,
         CASE WHEN length(address.state) > 20 THEN 'state' END,
         CASE WHEN length(address.street) > 20 THEN 'street' END], lambda x: x IS NOT NULL) AS violations
FROM p
