SELECT route_name,
       CASE WHEN is_holiday THEN 'holiday'
            WHEN departure_day_of_week IN ('Saturday', 'Sunday') THEN 'weekend'
            ELSE 'weekday' END AS day_type,
       count(*) AS sailings, 100.0 * sum(booked_passengers) / sum(capacity) AS load_factor_pct
FROM fct_voyage_performance WHERE capacity > 0 GROUP BY ALL
