-- include: load, backfill
, places AS (
    SELECT zip, city, state FROM l_city UNION ALL SELECT NULL, NULL, NULL),
located AS (SELECT customer_id, zip FROM l_customer)
SELECT p.zip, p.city, p.state,
    (SELECT count(*) FROM located c WHERE c.zip IS NOT DISTINCT FROM p.zip) AS customers,
    (SELECT count(*) FROM b_orders o LEFT JOIN located c USING (customer_id) WHERE c.zip IS NOT DISTINCT FROM p.zip) AS orders,
    (SELECT CAST(coalesce(sum(o.order_total), 0) AS DECIMAL(38, 2)) FROM b_orders o LEFT JOIN located c USING (customer_id)
        WHERE c.zip IS NOT DISTINCT FROM p.zip) AS sales
FROM places p
