WITH v AS (
  SELECT *, departure_day_of_week IN ('Saturday', 'Sunday') AS is_weekend,
         hour(departure_time) >= 6 AND hour(departure_time) < 18 AS is_daytime
  FROM fct_voyage_performance WHERE capacity > 0
)
SELECT 'slot' AS grouping, sailing_number, departure_day_of_week, NULL::BOOLEAN AS is_weekend,
       NULL::BOOLEAN AS is_daytime, count(*) AS sailings,
       100.0 * sum(booked_passengers) / sum(capacity) AS load_factor_pct
FROM v GROUP BY sailing_number, departure_day_of_week
UNION ALL
SELECT 'week_part', NULL, NULL, is_weekend, NULL, count(*),
       100.0 * sum(booked_passengers) / sum(capacity)
FROM v GROUP BY is_weekend
UNION ALL
SELECT 'day_part', NULL, NULL, NULL, is_daytime, count(*),
       100.0 * sum(booked_passengers) / sum(capacity)
FROM v GROUP BY is_daytime
