WITH per AS (
  SELECT schedule_id, min(route_name) AS route_name, min(departure_date) AS departure_date,
         count(*) FILTER (WHERE lead_time >= 14) AS early, count(*) AS final
  FROM fct_ticket_sales GROUP BY schedule_id
), ratio AS (
  SELECT route_name, CASE WHEN sum(early) <> 0 THEN sum(final) / sum(early) END AS pickup_ratio
  FROM per WHERE departure_date < DATE '2025-07-01' GROUP BY route_name
)
SELECT p.schedule_id, p.route_name, p.early AS early_tickets, r.pickup_ratio,
       p.early * r.pickup_ratio AS forecast_tickets, p.final AS actual_tickets
FROM per p LEFT JOIN ratio r ON p.route_name IS NOT DISTINCT FROM r.route_name
WHERE NOT (p.departure_date < DATE '2025-07-01') OR p.departure_date IS NULL
