-- Order lines with exact repeats removed.
SELECT DISTINCT * FROM order_details
