-- include: load, backfill
SELECT
    (SELECT count(*) FROM l_customer) AS customers,
    (SELECT count(*) FROM l_customer WHERE customer_id NOT IN (
        SELECT o.customer_id FROM l_orders o JOIN l_order_line l USING (order_id)
        WHERE o.customer_id IS NOT NULL)) AS customers_without_purchase,
    (SELECT count(*) FROM l_product) AS products,
    (SELECT count(*) FROM l_product WHERE product_id NOT IN (SELECT product_id FROM l_order_line))
        AS products_never_sold,
    (SELECT count(*) FROM l_orders) AS orders,
    (SELECT count(*) FROM l_orders WHERE order_id NOT IN (SELECT order_id FROM l_order_line))
        AS orders_without_lines,
    (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM l_order_line) AS units,
    (SELECT count(*) FROM l_order_line) AS order_lines,
    (SELECT CAST(coalesce(sum(order_total), 0) AS DECIMAL(38, 2)) FROM b_orders) AS sum_order_totals
