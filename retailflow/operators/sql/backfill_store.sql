-- include: load, backfill
SELECT order_id, customer_id, date_placed, order_total FROM b_orders
