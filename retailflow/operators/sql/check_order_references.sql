-- include: load
SELECT order_id, customer_id, 'unknown_customer' AS reason
FROM (SELECT DISTINCT order_id, customer_id FROM order_rows)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM l_customer)
