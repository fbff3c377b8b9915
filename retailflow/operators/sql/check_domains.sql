WITH c AS (SELECT DISTINCT * FROM customer_rows), p AS (SELECT DISTINCT * FROM product_rows)
SELECT 'customer' AS table_name, customer_id AS row_id, 'first_name' AS column_name, first_name AS value FROM c WHERE length(first_name) > 64
UNION ALL SELECT 'customer', customer_id, 'last_name', last_name FROM c WHERE length(last_name) > 32
UNION ALL SELECT 'customer', customer_id, 'email', email FROM c WHERE length(email) > 128
UNION ALL SELECT 'customer', customer_id, 'street1', street1 FROM c WHERE length(street1) > 128
UNION ALL SELECT 'customer', customer_id, 'street2', street2 FROM c WHERE length(street2) > 128
UNION ALL SELECT 'customer', customer_id, 'zip', zip FROM c
    WHERE NOT (zip IS NULL OR zip = '' OR regexp_full_match(zip, '[0-9]{1,5}'))
UNION ALL SELECT 'product', product_id, 'name', name FROM p WHERE length(name) > 128
UNION ALL SELECT 'product', product_id, 'current_price', current_price FROM (
    SELECT *, replace(replace(current_price, '$', ''), ',', '') AS digits FROM p)
    WHERE NOT (current_price IS NULL OR digits = ''
         OR (regexp_full_match(digits, '[0-9]+([.][0-9]{1,2})?')
             AND coalesce(TRY_CAST(digits AS DECIMAL(38, 2)) < 10000, false)))
