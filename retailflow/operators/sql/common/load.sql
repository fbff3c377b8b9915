cr AS (
    SELECT customer_id, first_name, last_name, city, state, zip, street1, street2, email, birth_date,
           count(*) AS copies
    FROM customer_rows
    GROUP BY ALL
),
cr_class AS (
    SELECT *,
        CASE
            WHEN customer_id IS NULL THEN 'null_key'
            WHEN row_number() OVER (
                PARTITION BY customer_id
                ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                         zip NULLS FIRST, street1 NULLS FIRST, street2 NULLS FIRST, email NULLS FIRST,
                         birth_date NULLS FIRST
            ) > 1 THEN 'duplicate_key'
            WHEN coalesce(length(first_name) > 64, false) OR coalesce(length(last_name) > 32, false)
                 OR coalesce(length(email) > 128, false) OR coalesce(length(street1) > 128, false)
                 OR coalesce(length(street2) > 128, false)
                 OR NOT (zip IS NULL OR zip = '' OR regexp_full_match(zip, '[0-9]{1,5}')) THEN 'bad_domain'
        END AS reason
    FROM cr
),
l_customer AS (
    SELECT customer_id, first_name, last_name, email, street1 AS address1,
        CASE WHEN rtrim(street2, ' ') <> '' THEN street2 END AS address2,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END AS birth_date,
        CASE WHEN regexp_full_match(zip, '[0-9]{1,5}') THEN lpad(zip, 5, '0') END AS zip,
        city, state
    FROM cr_class
    WHERE reason IS NULL
),
l_city AS (
    SELECT zip, city, state
    FROM (
        SELECT zip, city, state, row_number() OVER (PARTITION BY zip ORDER BY customer_id) AS rn
        FROM l_customer
        WHERE zip IS NOT NULL
    )
    WHERE rn = 1
),
pr AS (
    SELECT product_id, name, current_price, qty_on_hand, count(*) AS copies
    FROM product_rows
    GROUP BY ALL
),
pr_price AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY product_id ORDER BY name NULLS FIRST, current_price NULLS FIRST, qty_on_hand NULLS FIRST
        ) AS rn,
        replace(replace(current_price, '$', ''), ',', '') AS digits
    FROM pr
),
pr_valid AS (
    SELECT *,
        (current_price IS NULL OR digits = ''
         OR (regexp_full_match(digits, '[0-9]+([.][0-9]{1,2})?')
             AND coalesce(TRY_CAST(digits AS DECIMAL(38, 2)) < 10000, false))) AS price_ok
    FROM pr_price
),
pr_class AS (
    SELECT *,
        CASE
            WHEN product_id IS NULL THEN 'null_key'
            WHEN rn > 1 THEN 'duplicate_key'
            WHEN coalesce(length(name) > 128, false) OR NOT price_ok THEN 'bad_domain'
        END AS reason
    FROM pr_valid
),
l_product AS (
    SELECT product_id, name,
        CASE WHEN price_ok AND digits <> '' THEN CAST(digits AS DECIMAL(6, 2)) END AS current_price,
        qty_on_hand
    FROM pr_class
    WHERE reason IS NULL
),
orr AS (
    SELECT order_id, customer_id, count(*) AS copies
    FROM order_rows
    GROUP BY ALL
),
or_class AS (
    SELECT *,
        CASE
            WHEN order_id IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS FIRST) > 1 THEN 'duplicate_key'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM l_customer)
                THEN 'unknown_customer'
        END AS reason
    FROM orr
),
l_orders AS (
    SELECT order_id, customer_id, CAST(NULL AS DATE) AS date_placed, CAST(NULL AS DATE) AS date_shipped
    FROM or_class
    WHERE reason IS NULL
),
ur_class AS (
    SELECT order_id, product_id, count(*) AS units,
        CASE
            WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
            WHEN order_id NOT IN (SELECT order_id FROM l_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM l_product) THEN 'unknown_product'
        END AS reason
    FROM unit_rows
    GROUP BY ALL
),
l_order_line AS (
    SELECT order_id, product_id, CAST(units AS INTEGER) AS quantity
    FROM ur_class
    WHERE reason IS NULL
),
