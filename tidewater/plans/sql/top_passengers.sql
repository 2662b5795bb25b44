SELECT CAST(row_number() OVER (ORDER BY boardings DESC, total_fare DESC NULLS LAST, passenger_id)
            AS INTEGER) AS rank_no, passenger_id, boardings, total_fare
FROM dim_passengers
ORDER BY rank_no
LIMIT 20
