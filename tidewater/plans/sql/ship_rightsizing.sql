WITH slot AS (
  SELECT route_name, departure_day_of_week, sailing_number, count(*) AS sailings, max(booked_passengers) AS max_booked,
         min(capacity) FILTER (WHERE capacity > 0) AS smallest_capacity
  FROM fct_voyage_performance GROUP BY ALL
), fit AS (
  SELECT s.*, k.ship_id, k.max_passenger_capacity AS size
  FROM slot s LEFT JOIN stg_ships k
    ON k.end_date IS NULL AND k.max_passenger_capacity > 0 AND k.max_passenger_capacity >= s.max_booked
  QUALIFY row_number() OVER (PARTITION BY route_name, departure_day_of_week, sailing_number
                             ORDER BY k.max_passenger_capacity, k.ship_id) = 1
)
SELECT route_name, departure_day_of_week, sailing_number, sailings, max_booked, smallest_capacity,
       ship_id AS suggested_ship_id, size AS suggested_capacity, coalesce(size < smallest_capacity, false) AS can_downsize
FROM fit
