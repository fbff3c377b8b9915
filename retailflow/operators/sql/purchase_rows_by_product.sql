-- include: load
SELECT p.product_id, l.order_id, o.customer_id, c.first_name, c.last_name, l.quantity
FROM l_product p
LEFT JOIN l_order_line l ON l.product_id = p.product_id
LEFT JOIN l_orders o ON o.order_id = l.order_id
LEFT JOIN l_customer c ON c.customer_id = o.customer_id
