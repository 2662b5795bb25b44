SELECT 'ticket_booking' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.reservation_id) IS NULL OR trim(c.reservation_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.reservation_id) IS NULL OR trim(c.reservation_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM reservations p WHERE trim(p.reservation_id) = trim(c.reservation_id))) AS orphan_rows
FROM reservation_details c
UNION ALL
SELECT 'ticket_sailing' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.schedule_id) IS NULL OR trim(c.schedule_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.schedule_id) IS NULL OR trim(c.schedule_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM schedules p WHERE trim(p.schedule_id) = trim(c.schedule_id))) AS orphan_rows
FROM reservation_details c
UNION ALL
SELECT 'ticket_class' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.room_class_id) IS NULL OR trim(c.room_class_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.room_class_id) IS NULL OR trim(c.room_class_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM room_class_masters p WHERE trim(p.room_class_id) = trim(c.room_class_id))) AS orphan_rows
FROM reservation_details c
UNION ALL
SELECT 'ticket_passenger' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.passenger_id) IS NULL OR trim(c.passenger_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.passenger_id) IS NULL OR trim(c.passenger_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM passengers p WHERE trim(p.passenger_id) = trim(c.passenger_id))) AS orphan_rows
FROM reservation_details c
UNION ALL
SELECT 'ticket_ship' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.ship_id) IS NULL OR trim(c.ship_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.ship_id) IS NULL OR trim(c.ship_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM ships p WHERE trim(p.ship_id) = trim(c.ship_id))) AS orphan_rows
FROM reservation_details c
UNION ALL
SELECT 'sailing_ship' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.ship_id) IS NULL OR trim(c.ship_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.ship_id) IS NULL OR trim(c.ship_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM ships p WHERE trim(p.ship_id) = trim(c.ship_id))) AS orphan_rows
FROM schedules c
UNION ALL
SELECT 'sailing_section' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.route_id) IS NULL OR trim(c.route_id) = '' OR trim(c.departure_port_id) IS NULL OR trim(c.departure_port_id) = '' OR trim(c.arrival_port_id) IS NULL OR trim(c.arrival_port_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.route_id) IS NULL OR trim(c.route_id) = '' OR trim(c.departure_port_id) IS NULL OR trim(c.departure_port_id) = '' OR trim(c.arrival_port_id) IS NULL OR trim(c.arrival_port_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM sections p WHERE trim(p.route_id) = trim(c.route_id) AND trim(p.departure_port_id) = trim(c.departure_port_id) AND trim(p.arrival_port_id) = trim(c.arrival_port_id))) AS orphan_rows
FROM schedules c
UNION ALL
SELECT 'sailing_departure_port' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.departure_port_id) IS NULL OR trim(c.departure_port_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.departure_port_id) IS NULL OR trim(c.departure_port_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM ports p WHERE trim(p.port_id) = trim(c.departure_port_id))) AS orphan_rows
FROM schedules c
UNION ALL
SELECT 'sailing_arrival_port' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.arrival_port_id) IS NULL OR trim(c.arrival_port_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.arrival_port_id) IS NULL OR trim(c.arrival_port_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM ports p WHERE trim(p.port_id) = trim(c.arrival_port_id))) AS orphan_rows
FROM schedules c
UNION ALL
SELECT 'inventory_sailing' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.schedule_id) IS NULL OR trim(c.schedule_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.schedule_id) IS NULL OR trim(c.schedule_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM schedules p WHERE trim(p.schedule_id) = trim(c.schedule_id))) AS orphan_rows
FROM inventories c
UNION ALL
SELECT 'inventory_class' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.room_class_id) IS NULL OR trim(c.room_class_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.room_class_id) IS NULL OR trim(c.room_class_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM room_class_masters p WHERE trim(p.room_class_id) = trim(c.room_class_id))) AS orphan_rows
FROM inventories c
UNION ALL
SELECT 'layout_ship' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.ship_id) IS NULL OR trim(c.ship_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.ship_id) IS NULL OR trim(c.ship_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM ships p WHERE trim(p.ship_id) = trim(c.ship_id))) AS orphan_rows
FROM ship_room_classes c
UNION ALL
SELECT 'section_route' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE trim(c.route_id) IS NULL OR trim(c.route_id) = '') AS null_keys,
       count(*) FILTER (WHERE NOT (trim(c.route_id) IS NULL OR trim(c.route_id) = '')
                        AND NOT EXISTS (SELECT 1 FROM routes p WHERE trim(p.route_id) = trim(c.route_id))) AS orphan_rows
FROM sections c
