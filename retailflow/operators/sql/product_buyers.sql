-- include: load
SELECT p.product_id, p.name AS product_name, e.customers
FROM l_product p
LEFT JOIN (
    SELECT product_id, string_agg(label, ',' ORDER BY customer_id) AS customers
    FROM (
        SELECT DISTINCT l.product_id, c.customer_id,
            CAST(c.customer_id AS VARCHAR) || ' ' || c.first_name || ' ' || c.last_name AS label
        FROM l_order_line l JOIN l_orders o USING (order_id) JOIN l_customer c ON c.customer_id = o.customer_id
        WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL
    )
    GROUP BY product_id
) e USING (product_id)
