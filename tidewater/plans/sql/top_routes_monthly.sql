WITH per AS (
  SELECT date_trunc('month', departure_date)::DATE AS departure_month, route_name,
         CAST(coalesce(sum(applied_fare), 0) AS BIGINT) AS revenue, count(*) AS tickets
  FROM fct_ticket_sales WHERE route_name IS NOT NULL
  GROUP BY date_trunc('month', departure_date)::DATE, route_name
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY departure_month ORDER BY revenue DESC) AS INTEGER)
         AS revenue_rank FROM per)
WHERE revenue_rank <= 3
