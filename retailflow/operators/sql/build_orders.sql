-- include: load
SELECT order_id, customer_id, date_placed, date_shipped FROM l_orders
