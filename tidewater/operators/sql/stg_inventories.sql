SELECT trim(schedule_id) AS schedule_id, trim(room_class_id) AS room_class_id, room_count,
       remaining_room_cnt, num_of_people, remaining_num_of_people
FROM inventories
