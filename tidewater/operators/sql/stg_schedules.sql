SELECT trim(schedule_id) AS schedule_id, trim(ship_id) AS ship_id, trim(route_id) AS route_id,
       trim(departure_port_id) AS departure_port_id, trim(arrival_port_id) AS arrival_port_id,
       CAST(departure_time AS DATE) AS departure_date,
       CAST(departure_time AS TIMESTAMP) AS departure_time,
       dayname(CAST(departure_time AS DATE)) AS departure_day_of_week,
       CAST(arrival_time AS DATE) AS arrival_date,
       CAST(arrival_time AS TIMESTAMP) AS arrival_time,
       dayname(CAST(arrival_time AS DATE)) AS arrival_day_of_week
FROM schedules
