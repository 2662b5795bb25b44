WITH held AS (
  SELECT schedule_id, room_class_id, count(DISTINCT (reservation_id, detail_id)) AS tickets
  FROM stg_reservation_details
  WHERE schedule_id IS NOT NULL AND room_class_id IS NOT NULL
    AND reservation_id IS NOT NULL AND detail_id IS NOT NULL
  GROUP BY schedule_id, room_class_id
), sailing_ship AS (
  SELECT DISTINCT schedule_id, ship_id FROM stg_schedules WHERE ship_id IS NOT NULL
), berths AS (
  SELECT ship_id, room_class_id, sum(room_count * capacity_per_room) AS berths
  FROM stg_ship_room_classes GROUP BY ship_id, room_class_id
)
SELECT h.schedule_id, h.room_class_id, ss.ship_id, CAST(b.berths AS BIGINT) AS berths,
       h.tickets, CAST(h.tickets - b.berths AS BIGINT) AS excess
FROM held h JOIN sailing_ship ss ON h.schedule_id = ss.schedule_id
JOIN berths b ON b.ship_id = ss.ship_id AND b.room_class_id = h.room_class_id
WHERE h.tickets > b.berths
