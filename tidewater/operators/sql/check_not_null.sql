SELECT 'ships' AS table_name, 'ship_id' AS column_name, count(*) FILTER (WHERE ship_id IS NULL) AS failures FROM ships
UNION ALL
SELECT 'ships' AS table_name, 'ship_name' AS column_name, count(*) FILTER (WHERE ship_name IS NULL) AS failures FROM ships
UNION ALL
SELECT 'room_class_masters' AS table_name, 'room_class_id' AS column_name, count(*) FILTER (WHERE room_class_id IS NULL) AS failures FROM room_class_masters
UNION ALL
SELECT 'room_class_masters' AS table_name, 'room_class_name' AS column_name, count(*) FILTER (WHERE room_class_name IS NULL) AS failures FROM room_class_masters
UNION ALL
SELECT 'ship_room_classes' AS table_name, 'ship_id' AS column_name, count(*) FILTER (WHERE ship_id IS NULL) AS failures FROM ship_room_classes
UNION ALL
SELECT 'ship_room_classes' AS table_name, 'room_class_id' AS column_name, count(*) FILTER (WHERE room_class_id IS NULL) AS failures FROM ship_room_classes
UNION ALL
SELECT 'ports' AS table_name, 'port_id' AS column_name, count(*) FILTER (WHERE port_id IS NULL) AS failures FROM ports
UNION ALL
SELECT 'ports' AS table_name, 'port_name' AS column_name, count(*) FILTER (WHERE port_name IS NULL) AS failures FROM ports
UNION ALL
SELECT 'routes' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS failures FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'route_name' AS column_name, count(*) FILTER (WHERE route_name IS NULL) AS failures FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS failures FROM routes
UNION ALL
SELECT 'sections' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS failures FROM sections
UNION ALL
SELECT 'sections' AS table_name, 'dep_section_seq' AS column_name, count(*) FILTER (WHERE dep_section_seq IS NULL) AS failures FROM sections
UNION ALL
SELECT 'sections' AS table_name, 'arr_section_seq' AS column_name, count(*) FILTER (WHERE arr_section_seq IS NULL) AS failures FROM sections
UNION ALL
SELECT 'sections' AS table_name, 'departure_port_id' AS column_name, count(*) FILTER (WHERE departure_port_id IS NULL) AS failures FROM sections
UNION ALL
SELECT 'sections' AS table_name, 'arrival_port_id' AS column_name, count(*) FILTER (WHERE arrival_port_id IS NULL) AS failures FROM sections
UNION ALL
SELECT 'schedules' AS table_name, 'schedule_id' AS column_name, count(*) FILTER (WHERE schedule_id IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'ship_id' AS column_name, count(*) FILTER (WHERE ship_id IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'route_id' AS column_name, count(*) FILTER (WHERE route_id IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'departure_port_id' AS column_name, count(*) FILTER (WHERE departure_port_id IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'arrival_port_id' AS column_name, count(*) FILTER (WHERE arrival_port_id IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'departure_time' AS column_name, count(*) FILTER (WHERE departure_time IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'schedules' AS table_name, 'arrival_time' AS column_name, count(*) FILTER (WHERE arrival_time IS NULL) AS failures FROM schedules
UNION ALL
SELECT 'reservations' AS table_name, 'reservation_id' AS column_name, count(*) FILTER (WHERE reservation_id IS NULL) AS failures FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'reservation_name' AS column_name, count(*) FILTER (WHERE reservation_name IS NULL) AS failures FROM reservations
UNION ALL
SELECT 'reservations' AS table_name, 'reservation_date' AS column_name, count(*) FILTER (WHERE reservation_date IS NULL) AS failures FROM reservations
UNION ALL
SELECT 'reservation_details' AS table_name, 'reservation_id' AS column_name, count(*) FILTER (WHERE reservation_id IS NULL) AS failures FROM reservation_details
UNION ALL
SELECT 'reservation_details' AS table_name, 'detail_id' AS column_name, count(*) FILTER (WHERE detail_id IS NULL) AS failures FROM reservation_details
UNION ALL
SELECT 'reservation_details' AS table_name, 'schedule_id' AS column_name, count(*) FILTER (WHERE schedule_id IS NULL) AS failures FROM reservation_details
UNION ALL
SELECT 'reservation_details' AS table_name, 'ship_id' AS column_name, count(*) FILTER (WHERE ship_id IS NULL) AS failures FROM reservation_details
UNION ALL
SELECT 'reservation_details' AS table_name, 'room_class_id' AS column_name, count(*) FILTER (WHERE room_class_id IS NULL) AS failures FROM reservation_details
UNION ALL
SELECT 'inventories' AS table_name, 'schedule_id' AS column_name, count(*) FILTER (WHERE schedule_id IS NULL) AS failures FROM inventories
UNION ALL
SELECT 'inventories' AS table_name, 'room_class_id' AS column_name, count(*) FILTER (WHERE room_class_id IS NULL) AS failures FROM inventories
