-- include: load
SELECT order_id, product_id, units, reason FROM ur_class WHERE reason IS NOT NULL
