WITH s AS (SELECT DISTINCT * FROM stg_schedules),
paired AS (
  SELECT ship_id, schedule_id, arrival_port_id, arrival_time,
         lead(schedule_id) OVER w AS next_schedule_id,
         lead(departure_port_id) OVER w AS next_departure_port_id,
         lead(departure_time) OVER w AS next_departure_time
  FROM s WINDOW w AS (PARTITION BY ship_id ORDER BY departure_time, schedule_id)
), flagged AS (
  SELECT *, next_departure_port_id IS DISTINCT FROM arrival_port_id AS port_conflict,
         coalesce(next_departure_time < arrival_time, false) AS overlap_conflict
  FROM paired WHERE next_schedule_id IS NOT NULL
)
SELECT ship_id, schedule_id, next_schedule_id,
       CASE WHEN port_conflict AND overlap_conflict THEN 'both'
            WHEN port_conflict THEN 'port' ELSE 'overlap' END AS conflict
FROM flagged WHERE port_conflict OR overlap_conflict
