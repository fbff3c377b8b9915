-- include: load
SELECT c.customer_id, c.first_name, c.last_name, e.products
FROM l_customer c
LEFT JOIN (
    SELECT customer_id, string_agg(label, '|' ORDER BY product_id) AS products
    FROM (
        SELECT DISTINCT o.customer_id, l.product_id, CAST(l.product_id AS VARCHAR) || ' ' || p.name AS label
        FROM l_order_line l JOIN l_orders o USING (order_id) JOIN l_product p USING (product_id)
        WHERE o.customer_id IS NOT NULL AND p.name IS NOT NULL
    )
    GROUP BY customer_id
) e USING (customer_id)
