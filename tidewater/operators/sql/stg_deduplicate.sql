SELECT DISTINCT reservation_id, detail_id, schedule_id, passenger_id, passenger_type, ship_id,
       room_class_id, applied_fare
FROM reservation_details
