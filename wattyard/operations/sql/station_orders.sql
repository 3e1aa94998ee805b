-- Every station with each of its orders, or once with nulls if it has none.
SELECT s.id AS station_id, s.name, o.*
FROM charging_orders o JOIN charging_piles p ON p.id = o.pile_id
RIGHT JOIN charging_stations s ON s.id = p.station_id
