-- include: load
SELECT c.customer_id, c.first_name, c.last_name,
    (SELECT count(*) FROM l_orders o WHERE o.customer_id = c.customer_id) AS orders
FROM l_customer c
WHERE c.customer_id NOT IN (
    SELECT o.customer_id FROM l_orders o JOIN l_order_line l USING (order_id) WHERE o.customer_id IS NOT NULL
)
