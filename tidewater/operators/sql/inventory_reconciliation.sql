WITH stock AS (
  SELECT schedule_id, room_class_id, num_of_people - remaining_num_of_people AS sold_num_of_people
  FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id, room_class_id
                    ORDER BY room_count NULLS FIRST, remaining_room_cnt NULLS FIRST,
                             num_of_people NULLS FIRST, remaining_num_of_people NULLS FIRST) AS rn
        FROM stg_inventories) WHERE rn = 1
), held AS (
  SELECT schedule_id, room_class_id, count(DISTINCT (reservation_id, detail_id)) AS ticket_count
  FROM stg_reservation_details
  WHERE schedule_id IS NOT NULL AND room_class_id IS NOT NULL
  GROUP BY schedule_id, room_class_id
)
SELECT coalesce(s.schedule_id, h.schedule_id) AS schedule_id,
       coalesce(s.room_class_id, h.room_class_id) AS room_class_id,
       s.sold_num_of_people, coalesce(h.ticket_count, 0) AS ticket_count,
       coalesce(h.ticket_count, 0) - s.sold_num_of_people AS difference
FROM stock s FULL OUTER JOIN held h
  ON s.schedule_id = h.schedule_id AND s.room_class_id = h.room_class_id
