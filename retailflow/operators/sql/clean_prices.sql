SELECT product_id, price_text,
    CASE WHEN valid AND digits <> '' THEN CAST(digits AS DECIMAL(6, 2)) END AS current_price, valid
FROM (
    SELECT product_id, current_price AS price_text, digits,
        (current_price IS NULL OR digits = ''
         OR (regexp_full_match(digits, '[0-9]+([.][0-9]{1,2})?')
             AND coalesce(TRY_CAST(digits AS DECIMAL(38, 2)) < 10000, false))) AS valid
    FROM (SELECT *, replace(replace(current_price, '$', ''), ',', '') AS digits FROM product_rows)
)
