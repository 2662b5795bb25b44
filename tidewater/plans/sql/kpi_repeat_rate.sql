SELECT count(*) AS identified_passengers, count(*) FILTER (WHERE boardings >= 2) AS repeat_passengers,
       (count(*) FILTER (WHERE boardings >= 2)) / nullif(count(*), 0) AS repeat_rate_identified
FROM dim_passengers
