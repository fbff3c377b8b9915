-- include: load, backfill
, d_lines AS (
    SELECT l.order_id,
        '[' || string_agg(
            '{"Product_Name":' || coalesce(to_json(p.name)::VARCHAR, 'null')
            || ',"Unit_Price":' || coalesce(CAST(l.unit_price AS VARCHAR), 'null')
            || ',"Quantity":' || CAST(l.quantity AS VARCHAR) || '}',
            ',' ORDER BY l.product_id) || ']' AS details
    FROM b_line l
    LEFT JOIN l_product p USING (product_id)
    GROUP BY l.order_id
),
d_elements AS (
    SELECT o.customer_id,
        '{"Date_Orderplaced":' || coalesce('"' || CAST(o.date_placed AS VARCHAR) || '"', 'null')
        || ',"Product_Details":' || coalesce(d.details, 'null') || '}' AS element,
        min(o.order_id) AS first_order
    FROM l_orders o
    LEFT JOIN d_lines d USING (order_id)
    WHERE o.customer_id IS NOT NULL
    GROUP BY ALL
),
d_customer AS (
    SELECT customer_id, '[' || string_agg(element, ',' ORDER BY first_order) || ']' AS order_details
    FROM d_elements
    GROUP BY customer_id
)
SELECT c.customer_id,
    '{"Customer_Name":' || coalesce(to_json(c.first_name || ' ' || c.last_name)::VARCHAR, 'null')
    || ',"Customer_address":' || coalesce(to_json(c.address1)::VARCHAR, 'null')
    || ',"Order_Details":'
    || coalesce(x.order_details, '[{"Date_Orderplaced":null,"Product_Details":null}]') || '}' AS document
FROM l_customer c
LEFT JOIN d_customer x USING (customer_id)
