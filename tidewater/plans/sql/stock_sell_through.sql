WITH stock AS (
  SELECT trim(schedule_id) AS schedule_id, trim(room_class_id) AS room_class_id, snapshot_date,
         min(remaining_num_of_people) AS berths
  FROM inventory_snapshots WHERE remaining_num_of_people IS NOT NULL GROUP BY ALL
), pace AS (
  SELECT a.*, (b.berths - a.berths)::DOUBLE / (a.snapshot_date - b.snapshot_date) AS pace
  FROM stock a ASOF LEFT JOIN stock b
    ON a.schedule_id = b.schedule_id AND a.room_class_id = b.room_class_id AND a.snapshot_date > b.snapshot_date
), ends AS (
  SELECT schedule_id, room_class_id, min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS last_snapshot_date,
         arg_min(berths, snapshot_date) - arg_max(berths, snapshot_date) AS berths_sold, max(pace) AS peak_speed
  FROM pace GROUP BY ALL
)
SELECT schedule_id, room_class_id, first_snapshot_date, last_snapshot_date, berths_sold,
       berths_sold::DOUBLE / nullif(last_snapshot_date - first_snapshot_date, 0) AS sell_through_speed, peak_speed,
       (SELECT min(p.snapshot_date) FROM pace p WHERE p.schedule_id = e.schedule_id
          AND p.room_class_id = e.room_class_id AND p.pace = e.peak_speed) AS peak_date
FROM ends e
