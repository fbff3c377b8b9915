-- include: load
SELECT product_id, name, current_price, qty_on_hand FROM l_product
WHERE product_id NOT IN (SELECT product_id FROM l_order_line)
