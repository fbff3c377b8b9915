-- include: load
SELECT order_id, customer_id FROM l_orders WHERE order_id NOT IN (SELECT order_id FROM l_order_line)
