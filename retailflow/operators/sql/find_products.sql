-- include: load
SELECT r.request_id, p.product_id, p.name
FROM lookup_requests r JOIN l_product p ON lower(p.name) = lower(r.value)
WHERE r.kind = 'product_name' AND r.value <> ''
