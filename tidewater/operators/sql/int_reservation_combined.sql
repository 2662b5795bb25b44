SELECT t.reservation_id, t.detail_id, t.schedule_id, b.reservation_date,
       b.reservation_day_of_week, v.ship_id, v.ship_name, s.departure_date,
       s.departure_day_of_week, s.arrival_date, s.arrival_day_of_week, v.dep_port_name,
       v.arr_port_name, date_diff('day', b.reservation_date, s.departure_date) AS lead_time,
       t.passenger_id, t.passenger_id IS NOT NULL AS is_member_flg, b.reservation_name,
       t.passenger_type, t.room_class_id, c.room_class_name, t.applied_fare,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM stg_reservation_details t
JOIN stg_reservations b ON t.reservation_id = b.reservation_id
JOIN stg_schedules s ON t.schedule_id = s.schedule_id
JOIN int_vessel_schedules v ON t.schedule_id = v.schedule_id
JOIN stg_room_class_masters c ON t.room_class_id = c.room_class_id
