-- include: load
SELECT customer_id, first_name, last_name, email, reason FROM cr_class WHERE reason IN ('null_key', 'duplicate_key')
