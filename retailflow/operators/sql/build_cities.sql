-- include: load
SELECT zip, city, state FROM l_city
