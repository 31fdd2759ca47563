-- Members with the unknown-age marker 118 turned into null.
SELECT customer_id, NULLIF(age, 118) AS age, income FROM members
