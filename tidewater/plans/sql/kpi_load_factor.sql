SELECT ship_id, min(ship_name) AS ship_name, count(*) AS sailings,
       CAST(sum(booked_passengers) AS BIGINT) AS booked_passengers,
       CAST(sum(capacity) AS BIGINT) AS capacity,
       CASE WHEN sum(capacity) <> 0 THEN 100.0 * sum(booked_passengers) FILTER (WHERE capacity IS NOT NULL)
            / sum(capacity) END AS load_factor_pct
FROM fct_voyage_performance GROUP BY ship_id
