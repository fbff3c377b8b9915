-- include: load
SELECT customer_id, first_name, last_name, email, address1, address2, birth_date, zip FROM l_customer
