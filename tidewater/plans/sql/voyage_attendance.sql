WITH log AS (
  SELECT trim(reservation_id) AS reservation_id, trim(detail_id) AS detail_id, upper(trim(status)) AS status, status_time
  FROM ticket_statuses
), outcome AS (
  SELECT reservation_id, detail_id, bool_or(status = 'BOARDED') AS boarded,
         bool_or(status = 'CANCELLED' AND status_time = last_time) AS cancelled
  FROM (SELECT *, max(status_time) OVER (PARTITION BY reservation_id, detail_id) AS last_time FROM log)
  GROUP BY ALL
), counted AS (
  SELECT t.schedule_id, count(*) FILTER (WHERE o.boarded) AS boarded,
         count(*) FILTER (WHERE NOT o.boarded AND o.cancelled) AS cancelled, count(*) AS tickets
  FROM fct_ticket_sales t LEFT JOIN outcome o USING (reservation_id, detail_id) GROUP BY ALL
), sailing AS (
  SELECT v.schedule_id, v.capacity, v.booked_passengers, coalesce(c.boarded, 0) AS boarded,
         coalesce(c.cancelled, 0) AS cancelled, coalesce(c.tickets - c.boarded - c.cancelled, 0) AS no_shows
  FROM fct_voyage_performance v LEFT JOIN counted c USING (schedule_id)
)
SELECT *, boarded * 100.0::DOUBLE / nullif(capacity, 0) AS actual_load_factor_pct,
       no_shows::DOUBLE / nullif(boarded + no_shows, 0) AS no_show_rate
FROM sailing
