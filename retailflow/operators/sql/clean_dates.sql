SELECT customer_id, birth_date AS birth_text,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END AS birth_date
FROM customer_rows
