WITH booked AS (
  SELECT reservation_id, min(reservation_date) AS booking_date FROM stg_reservations GROUP BY ALL
), held AS (
  SELECT t.reservation_id, t.detail_id, t.applied_fare, max(s.departure_date) AS departed
  FROM stg_reservation_details t LEFT JOIN stg_schedules s USING (schedule_id)
  GROUP BY t.reservation_id, t.detail_id, t.applied_fare, t.schedule_id
)
SELECT reservation_id, booking_date, max(departed) AS last_departure_date, count(DISTINCT detail_id) AS tickets,
       coalesce(bool_or(applied_fare < 0), false) AS has_refund
FROM held JOIN booked USING (reservation_id)
GROUP BY reservation_id, booking_date
HAVING bool_and(departed IS NOT NULL) AND max(departed) < booking_date
