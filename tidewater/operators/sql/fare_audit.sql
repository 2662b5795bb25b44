WITH list(room_class_id, list_fare) AS (
  VALUES ('SY', 30000), ('SW', 60000), ('DX', 9000), ('TR', 6500), ('EC', 4500),
         ('FC', 11000), ('SC', 3800), ('TC', 2800)
)
SELECT t.room_class_id, CAST(any_value(l.list_fare) AS BIGINT) AS list_fare, count(*) AS tickets,
       count(*) FILTER (WHERE t.applied_fare IS NULL) AS null_fares,
       count(*) FILTER (WHERE t.applied_fare = l.list_fare) AS at_list,
       count(*) FILTER (WHERE t.applied_fare < l.list_fare) AS below_list,
       count(*) FILTER (WHERE t.applied_fare > l.list_fare) AS above_list,
       avg(t.applied_fare) AS avg_fare
FROM stg_reservation_details t LEFT JOIN list l ON t.room_class_id = l.room_class_id
GROUP BY t.room_class_id
