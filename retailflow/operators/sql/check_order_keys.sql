-- include: load
SELECT order_id, customer_id, reason FROM or_class WHERE reason IN ('null_key', 'duplicate_key')
