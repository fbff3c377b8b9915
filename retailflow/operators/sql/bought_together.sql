-- include: load
, each_product AS (SELECT product_id, count(*) AS n FROM l_order_line GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_id, count(*) AS orders_together, any_value(x.n) AS product_orders, any_value(y.n) AS other_orders
FROM l_order_line a JOIN l_order_line b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each_product x ON x.product_id = a.product_id JOIN each_product y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
