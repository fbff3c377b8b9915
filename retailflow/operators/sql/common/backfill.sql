b_line AS (
    SELECT l.order_id, l.product_id, l.quantity, p.current_price AS unit_price,
           CAST(l.quantity * p.current_price AS DECIMAL(18, 2)) AS line_total
    FROM l_order_line l
    LEFT JOIN l_product p USING (product_id)
),
b_total AS (
    SELECT order_id, CAST(sum(line_total) AS DECIMAL(18, 2)) AS order_total
    FROM b_line
    GROUP BY order_id
),
b_orders AS (
    SELECT o.order_id, o.customer_id, o.date_placed, t.order_total
    FROM l_orders o
    LEFT JOIN b_total t USING (order_id)
),
