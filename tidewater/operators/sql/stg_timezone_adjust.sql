SELECT schedule_id, ship_id, route_id, departure_port_id, arrival_port_id,
       departure_time + INTERVAL 9 HOUR AS departure_time,
       arrival_time + INTERVAL 9 HOUR AS arrival_time
FROM schedules
