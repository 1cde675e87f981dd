-- Station code to city name; stations without a known city are absent.
SELECT s.code, s.city_id, c.name AS city FROM stations s JOIN cities c ON c.id = s.city_id
