-- include: load, backfill
SELECT order_id, customer_id, order_total FROM b_orders
