SELECT customer_id, zip AS zip_raw,
    CASE WHEN regexp_full_match(zip, '[0-9]{1,5}') THEN lpad(zip, 5, '0') END AS zip,
    (zip IS NULL OR zip = '' OR regexp_full_match(zip, '[0-9]{1,5}')) AS valid
FROM customer_rows
