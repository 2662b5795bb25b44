WITH months AS (
  SELECT DISTINCT passenger_id, date_trunc('month', departure_date)::DATE AS month
  FROM fct_ticket_sales
  WHERE passenger_id IS NOT NULL AND passenger_id <> '' AND departure_date IS NOT NULL
), cohorts AS (
  SELECT passenger_id, min(month) AS cohort_month FROM months GROUP BY passenger_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month) AS month_offset,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_passengers,
       count(*) / any_value(s.cohort_size) AS retention
FROM months m JOIN cohorts c USING (passenger_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, date_diff('month', c.cohort_month, m.month)
