-- include: load
SELECT order_id, product_id, quantity, CAST(NULL AS DECIMAL(6, 2)) AS unit_price,
    CAST(NULL AS DECIMAL(18, 2)) AS line_total
FROM l_order_line
