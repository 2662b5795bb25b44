SELECT s.schedule_id, s.ship_id, sh.ship_name, s.departure_date, s.departure_time,
       s.departure_day_of_week, s.arrival_date, s.arrival_time, s.arrival_day_of_week,
       sec.dep_section_seq, sec.arr_section_seq, dp.port_name AS dep_port_name,
       ap.port_name AS arr_port_name, sec.travel_time_minutes,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM stg_schedules s
JOIN stg_sections sec ON s.route_id = sec.route_id
 AND s.departure_port_id = sec.departure_port_id AND s.arrival_port_id = sec.arrival_port_id
JOIN stg_ports dp ON s.departure_port_id = dp.port_id
JOIN stg_ports ap ON s.arrival_port_id = ap.port_id
JOIN stg_ships sh ON s.ship_id = sh.ship_id
