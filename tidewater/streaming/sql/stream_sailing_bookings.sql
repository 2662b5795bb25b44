WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reservation_id, detail_id) AS copy_no
    FROM stg_reservation_details
    WHERE reservation_id IS NOT NULL AND detail_id IS NOT NULL AND schedule_id IS NOT NULL)
  WHERE copy_no = 1
)
SELECT schedule_id, count(*) AS tickets, CAST(coalesce(sum(applied_fare), 0) AS BIGINT) AS revenue
FROM t GROUP BY schedule_id
