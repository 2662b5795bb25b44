WITH t AS (SELECT * FROM fct_ticket_sales WHERE reservation_date IS NOT NULL),
per_day AS (
  SELECT reservation_date AS booking_date, count(*) AS tickets, sum(applied_fare) AS revenue
  FROM t GROUP BY reservation_date
), calendar AS (
  SELECT CAST(unnest(generate_series(min(reservation_date), max(reservation_date), INTERVAL 1 DAY)) AS DATE)
         AS booking_date FROM t
)
SELECT c.booking_date, coalesce(p.tickets, 0) AS tickets,
       CAST(coalesce(p.revenue, 0) AS BIGINT) AS revenue,
       (SELECT coalesce(sum(q.tickets), 0) FROM per_day q
        WHERE q.booking_date BETWEEN c.booking_date - 6 AND c.booking_date) / 7.0 AS tickets_7d_avg
FROM calendar c LEFT JOIN per_day p ON c.booking_date = p.booking_date
