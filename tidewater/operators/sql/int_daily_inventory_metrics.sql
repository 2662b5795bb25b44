SELECT schedule_id, room_class_id, room_count, remaining_room_cnt,
       room_count - remaining_room_cnt AS sold_room_cnt,
       num_of_people, remaining_num_of_people,
       num_of_people - remaining_num_of_people AS sold_num_of_people,
       round((room_count - remaining_room_cnt) / nullif(room_count, 0), 4) AS room_utilization_rate,
       round((num_of_people - remaining_num_of_people) / nullif(num_of_people, 0), 4)
         AS people_utilization_rate,
       coalesce(remaining_room_cnt = 0, false) AS is_sold_out,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM stg_inventories
