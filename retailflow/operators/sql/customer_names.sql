-- include: load
SELECT row_number() OVER (
        ORDER BY lower(last_name) NULLS FIRST, lower(first_name) NULLS FIRST, customer_id
    ) AS position,
    customer_id, last_name AS LN, first_name AS FN
FROM l_customer
