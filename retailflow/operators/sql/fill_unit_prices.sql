-- include: load, backfill
SELECT order_id, product_id, quantity, unit_price FROM b_line
