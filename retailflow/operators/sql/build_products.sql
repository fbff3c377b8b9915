-- include: load
SELECT product_id, name, current_price, qty_on_hand FROM l_product
