WITH raw AS (
  SELECT *, row_number() OVER (
           PARTITION BY reservation_id, detail_id, schedule_id, passenger_id, passenger_type,
                        ship_id, room_class_id, applied_fare) AS copy_no
  FROM reservation_details
), tagged AS (
  SELECT trim(r.reservation_id) AS reservation_id, trim(r.detail_id) AS detail_id,
    CASE
      WHEN r.reservation_id IS NULL OR r.detail_id IS NULL OR r.schedule_id IS NULL
           OR r.ship_id IS NULL OR r.room_class_id IS NULL THEN 'missing_required'
      WHEN NOT EXISTS (SELECT 1 FROM reservations b
                       WHERE trim(b.reservation_id) = trim(r.reservation_id)) THEN 'unknown_booking'
      WHEN NOT EXISTS (SELECT 1 FROM schedules s
                       WHERE trim(s.schedule_id) = trim(r.schedule_id)) THEN 'unknown_sailing'
      WHEN NOT EXISTS (SELECT 1 FROM room_class_masters c
                       WHERE trim(c.room_class_id) = trim(r.room_class_id)) THEN 'unknown_class'
      WHEN copy_no > 1 THEN 'duplicate'
    END AS reason
  FROM raw r
)
SELECT reservation_id, detail_id, reason FROM tagged WHERE reason IS NOT NULL
