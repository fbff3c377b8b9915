-- include: load
SELECT r.request_id, c.customer_id, c.email
FROM lookup_requests r JOIN l_customer c ON lower(c.email) = lower(r.value)
WHERE r.kind = 'email' AND r.value <> ''
