-- include: load, backfill
SELECT c.customer_id, o.order_id, l.product_id, p.name AS product_name, l.quantity, l.unit_price
FROM l_customer c
LEFT JOIN l_orders o ON o.customer_id = c.customer_id
LEFT JOIN b_line l ON l.order_id = o.order_id
LEFT JOIN l_product p ON p.product_id = l.product_id
