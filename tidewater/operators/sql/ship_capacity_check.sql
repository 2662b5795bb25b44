SELECT s.ship_id, s.max_passenger_capacity,
       count(l.ship_id) AS layout_rows,
       sum(l.total_occupancy) AS stated_berths,
       sum(l.room_count * l.capacity_per_room) AS computed_berths,
       count(l.ship_id) FILTER (WHERE l.total_occupancy IS NULL
             OR l.total_occupancy <> l.room_count * l.capacity_per_room) AS bad_layout_rows
FROM stg_ships s LEFT JOIN stg_ship_room_classes l ON s.ship_id = l.ship_id
GROUP BY s.ship_id, s.max_passenger_capacity, s.ship_name, s.start_date, s.length, s.width,
         s.gross_tonnage, s.service_speed, s.end_date
