-- include: load, backfill
SELECT order_id, product_id, quantity, unit_price, line_total FROM b_line
