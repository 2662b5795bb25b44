WITH stock AS (
  SELECT DISTINCT * FROM stg_inventories
), sailing AS (
  SELECT DISTINCT schedule_id, ship_id FROM stg_schedules
  WHERE departure_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)
SELECT ship_id, room_class_id, count(DISTINCT schedule_id) AS sailings, CAST(sum(num_of_people) AS BIGINT) AS berths,
       CAST(sum(num_of_people - remaining_num_of_people) AS BIGINT) AS sold_berths,
       sum(num_of_people - remaining_num_of_people)::DOUBLE / nullif(sum(num_of_people), 0) AS utilization
FROM stock JOIN sailing USING (schedule_id) WHERE remaining_num_of_people IS NOT NULL GROUP BY ALL
