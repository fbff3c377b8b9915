-- include: load, backfill
SELECT 'line' AS kind, order_id, product_id, line_total AS total FROM b_line WHERE line_total > 99999.99
UNION ALL
SELECT 'order', order_id, NULL, order_total FROM b_orders WHERE order_total > 999999.99
