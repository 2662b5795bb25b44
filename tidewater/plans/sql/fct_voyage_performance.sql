WITH keyed_all AS (
  SELECT s.schedule_id, s.ship_id, sh.ship_name, s.departure_date, s.departure_time,
         s.departure_day_of_week, s.arrival_date, s.arrival_time, s.arrival_day_of_week,
         sec.dep_section_seq, sec.arr_section_seq, dp.port_name AS dep_port_name,
         ap.port_name AS arr_port_name, sec.travel_time_minutes,
         TIMESTAMP '2026-01-01 00:00:00' AS updated_at,
         s.route_id, s.departure_port_id, s.arrival_port_id
  FROM stg_schedules s
  JOIN stg_sections sec ON s.route_id = sec.route_id
   AND s.departure_port_id = sec.departure_port_id AND s.arrival_port_id = sec.arrival_port_id
  JOIN stg_ports dp ON s.departure_port_id = dp.port_id
  JOIN stg_ports ap ON s.arrival_port_id = ap.port_id
  JOIN stg_ships sh ON s.ship_id = sh.ship_id
), keyed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY ship_id NULLS FIRST, ship_name NULLS FIRST, departure_date NULLS FIRST, departure_time NULLS FIRST, departure_day_of_week NULLS FIRST, arrival_date NULLS FIRST, arrival_time NULLS FIRST, arrival_day_of_week NULLS FIRST, dep_section_seq NULLS FIRST, arr_section_seq NULLS FIRST, dep_port_name NULLS FIRST, arr_port_name NULLS FIRST, travel_time_minutes NULLS FIRST, updated_at NULLS FIRST, route_id NULLS FIRST, departure_port_id NULLS FIRST, arrival_port_id NULLS FIRST) AS rn
                 FROM keyed_all) WHERE rn = 1
), booked AS (
  SELECT schedule_id, count(*) AS n, max(lead_time) AS max_lead
  FROM fct_ticket_sales GROUP BY schedule_id
)
SELECT k.schedule_id, k.ship_id, k.ship_name, k.route_id, r.route_name,
       row_number() OVER (PARTITION BY k.route_id, k.departure_port_id, k.departure_date
                          ORDER BY k.departure_time, k.schedule_id) AS sailing_number,
       k.departure_date, k.departure_time, k.departure_day_of_week,
       k.departure_date IN (SELECT holiday_date FROM holidays) AS is_holiday,
       sh.max_passenger_capacity AS capacity,
       coalesce(b.n, 0) AS booked_passengers,
       CASE WHEN sh.max_passenger_capacity <> 0
            THEN 100.0 * coalesce(b.n, 0) / sh.max_passenger_capacity END AS load_factor_pct,
       CASE WHEN b.n IS NULL THEN 0.0
            ELSE b.n / (greatest(b.max_lead, 0) + 1) END AS sell_through_speed
FROM keyed k
LEFT JOIN booked b ON k.schedule_id = b.schedule_id
LEFT JOIN stg_ships sh ON k.ship_id = sh.ship_id
LEFT JOIN stg_routes r ON k.route_id = r.route_id
