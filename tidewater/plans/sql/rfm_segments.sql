WITH base AS (
  SELECT passenger_id, date_diff('day', latest_boarding_date, DATE '2026-01-01') AS recency_days,
         boardings AS frequency, CAST(coalesce(total_fare, 0) AS BIGINT) AS monetary
  FROM dim_passengers
), scored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days DESC, passenger_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency, passenger_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary, passenger_id) AS INTEGER) AS m_score
  FROM base
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM scored
