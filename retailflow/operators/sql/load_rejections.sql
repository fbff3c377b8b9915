-- include: load
SELECT 'customer_rows' AS source, customer_id AS id, CAST(NULL AS BIGINT) AS product_id, copies, reason
FROM cr_class WHERE reason IS NOT NULL
UNION ALL SELECT 'product_rows', product_id, NULL, copies, reason FROM pr_class WHERE reason IS NOT NULL
UNION ALL SELECT 'order_rows', order_id, NULL, copies, reason FROM or_class WHERE reason IS NOT NULL
UNION ALL SELECT 'unit_rows', order_id, product_id, units, reason FROM ur_class WHERE reason IS NOT NULL
