SELECT route_name, count(*) AS tickets, avg(lead_time) AS avg_lead_days,
       min(lead_time) AS min_lead_days, max(lead_time) AS max_lead_days,
       quantile_cont(lead_time, 0.5) AS median_lead_days
FROM fct_ticket_sales GROUP BY route_name
