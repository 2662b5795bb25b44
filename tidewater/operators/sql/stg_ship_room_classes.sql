SELECT trim(ship_id) AS ship_id, trim(room_class_id) AS room_class_id, room_count,
       capacity_per_room, total_occupancy
FROM ship_room_classes
