SELECT trim(reservation_id) AS reservation_id, reservation_name, reservation_email,
       reservation_date, dayname(reservation_date) AS reservation_day_of_week
FROM reservations
