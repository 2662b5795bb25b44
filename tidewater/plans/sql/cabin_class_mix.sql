WITH sold AS (
  SELECT route_name, CAST(date_trunc('month', departure_date) AS DATE) AS departure_month, room_class_name,
         count(*) AS tickets, CAST(coalesce(sum(applied_fare), 0) AS BIGINT) AS revenue
  FROM fct_ticket_sales GROUP BY ALL
)
SELECT *, tickets::DOUBLE / sum(tickets) OVER month AS ticket_share,
       revenue::DOUBLE / nullif(sum(revenue) OVER month, 0) AS revenue_share
FROM sold WINDOW month AS (PARTITION BY route_name, departure_month)
