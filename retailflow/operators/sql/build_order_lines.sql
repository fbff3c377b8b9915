-- include: load
SELECT order_id, product_id, quantity FROM l_order_line
