SELECT route_name, count(*) AS tickets, CAST(sum(applied_fare) AS BIGINT) AS revenue,
       sum(applied_fare) / count(*) AS arpu
FROM fct_ticket_sales GROUP BY route_name
