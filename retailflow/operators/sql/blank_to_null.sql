SELECT customer_id, street2, CASE WHEN rtrim(street2, ' ') <> '' THEN street2 END AS address2
FROM customer_rows
