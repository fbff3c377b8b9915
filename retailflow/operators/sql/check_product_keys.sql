-- include: load
SELECT product_id, name, current_price AS price_text, qty_on_hand, reason
FROM pr_class WHERE reason IN ('null_key', 'duplicate_key')
