SELECT route_name, departure_day_of_week, sailing_number, count(*) AS sailings,
       max(load_factor_pct) AS max_load_factor_pct, avg(load_factor_pct) AS avg_load_factor_pct
FROM fct_voyage_performance WHERE load_factor_pct IS NOT NULL
GROUP BY route_name, departure_day_of_week, sailing_number
HAVING max(load_factor_pct) <= 20
