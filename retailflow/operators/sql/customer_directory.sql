-- include: load
SELECT c.customer_id AS customer_number, c.first_name, c.last_name, c.address1 AS street1,
    c.address2 AS street2, t.city, t.state, c.zip AS zip_code, c.email
FROM l_customer c JOIN l_city t ON c.zip = t.zip
