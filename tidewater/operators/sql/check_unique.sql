SELECT 'ships' AS table_name, 'ship_id' AS column_name,
       (SELECT count(*) FROM (SELECT ship_id FROM ships WHERE ship_id IS NOT NULL GROUP BY ship_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'room_class_masters' AS table_name, 'room_class_id' AS column_name,
       (SELECT count(*) FROM (SELECT room_class_id FROM room_class_masters WHERE room_class_id IS NOT NULL GROUP BY room_class_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'ports' AS table_name, 'port_id' AS column_name,
       (SELECT count(*) FROM (SELECT port_id FROM ports WHERE port_id IS NOT NULL GROUP BY port_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'routes' AS table_name, 'route_id' AS column_name,
       (SELECT count(*) FROM (SELECT route_id FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'schedules' AS table_name, 'schedule_id' AS column_name,
       (SELECT count(*) FROM (SELECT schedule_id FROM schedules WHERE schedule_id IS NOT NULL GROUP BY schedule_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'reservations' AS table_name, 'reservation_id' AS column_name,
       (SELECT count(*) FROM (SELECT reservation_id FROM reservations WHERE reservation_id IS NOT NULL GROUP BY reservation_id HAVING count(*) > 1)) AS failures
