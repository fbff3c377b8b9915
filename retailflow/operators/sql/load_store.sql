-- include: load
SELECT 'city' AS table_name, (SELECT count(*) FROM l_city) AS loaded_rows, CAST(0 AS BIGINT) AS rejected_rows
UNION ALL SELECT 'customer', (SELECT count(*) FROM l_customer), (SELECT count(*) FROM cr_class WHERE reason IS NOT NULL)
UNION ALL SELECT 'product', (SELECT count(*) FROM l_product), (SELECT count(*) FROM pr_class WHERE reason IS NOT NULL)
UNION ALL SELECT 'orders', (SELECT count(*) FROM l_orders), (SELECT count(*) FROM or_class WHERE reason IS NOT NULL)
UNION ALL SELECT 'order_line', (SELECT count(*) FROM l_order_line),
    (SELECT coalesce(sum(units), 0) FROM ur_class WHERE reason IS NOT NULL)
