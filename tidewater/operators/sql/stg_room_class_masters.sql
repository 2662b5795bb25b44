SELECT trim(room_class_id) AS room_class_id, room_class_name, capacity_per_room, description
FROM room_class_masters
