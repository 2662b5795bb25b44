SELECT trim(ship_id) AS ship_id, ship_name, length, width, gross_tonnage, service_speed,
       max_passenger_capacity, start_date, end_date
FROM ships
