WITH list(room_class_id, fare, is_unit_rate) AS (
  VALUES ('SY', 30000::BIGINT, true), ('SW', 60000, true), ('DX', 9000, true), ('TR', 6500, true), ('EC', 4500, false),
         ('FC', 11000, true), ('SC', 3800, false), ('TC', 2800, false)
)
SELECT coalesce(l.room_class_id, m.room_class_id) AS room_class_id, l.fare, l.is_unit_rate,
       m.room_class_id IS NOT NULL AS in_class_master
FROM list l FULL JOIN (SELECT DISTINCT room_class_id FROM stg_room_class_masters) m ON l.room_class_id = m.room_class_id
