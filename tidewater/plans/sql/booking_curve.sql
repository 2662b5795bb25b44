WITH per_day AS (
  SELECT route_name, lead_time, count(*) AS tickets FROM fct_ticket_sales
  WHERE lead_time IS NOT NULL GROUP BY route_name, lead_time
)
SELECT route_name, lead_time, tickets,
       CAST(sum(tickets) OVER (PARTITION BY route_name ORDER BY lead_time DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_tickets,
       sum(tickets) OVER (PARTITION BY route_name ORDER BY lead_time DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(tickets) OVER (PARTITION BY route_name) AS cumulative_share
FROM per_day
