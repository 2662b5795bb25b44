SELECT trim(reservation_id) AS reservation_id, trim(detail_id) AS detail_id,
       trim(schedule_id) AS schedule_id, trim(passenger_id) AS passenger_id, passenger_type,
       CASE passenger_type WHEN 'ADULT' THEN '2' WHEN 'CHILD' THEN '1' WHEN 'INFANT' THEN '0'
            ELSE '99' END AS passenger_type_code,
       trim(ship_id) AS ship_id, trim(room_class_id) AS room_class_id,
       CAST(round(applied_fare) AS BIGINT) AS applied_fare
FROM reservation_details
