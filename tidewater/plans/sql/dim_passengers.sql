WITH t AS (
  SELECT * FROM fct_ticket_sales WHERE passenger_id IS NOT NULL AND passenger_id <> ''
), travel AS (
  SELECT passenger_id, count(DISTINCT schedule_id) AS boardings,
         min(departure_date) AS first_boarding_date, max(departure_date) AS latest_boarding_date,
         sum(applied_fare) AS total_fare
  FROM t GROUP BY passenger_id
), route_counts AS (
  SELECT passenger_id, route_name, count(*) AS n FROM t WHERE route_name IS NOT NULL
  GROUP BY passenger_id, route_name
), usual AS (
  SELECT passenger_id, route_name AS usual_route FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY n DESC, route_name) AS rk
    FROM route_counts) WHERE rk = 1
)
SELECT tr.passenger_id, m.gender, m.residence, tr.boardings, tr.first_boarding_date,
       tr.latest_boarding_date, u.usual_route,
       CASE WHEN m.birth_date <= DATE '2026-01-01'
            THEN CAST(floor((date_diff('year', m.birth_date, DATE '2026-01-01')
                 - CASE WHEN strftime(m.birth_date, '%m%d') > '0101' THEN 1 ELSE 0 END) / 10)
                 AS BIGINT) * 10
       END AS age_band,
       CAST(tr.total_fare AS BIGINT) AS total_fare, tr.total_fare / tr.boardings AS avg_ltv
FROM travel tr
LEFT JOIN usual u ON tr.passenger_id = u.passenger_id
LEFT JOIN passenger_master_clean m ON tr.passenger_id = m.passenger_id
