WITH t AS (
  SELECT * FROM (SELECT j.*, row_number() OVER (PARTITION BY j.reservation_id, j.detail_id
                                                 ORDER BY j.departure_date NULLS FIRST, j.dep_port_name NULLS FIRST, j.arr_port_name NULLS FIRST, j.is_member_flg NULLS FIRST, j.applied_fare NULLS FIRST) AS copy_no
                 FROM int_reservation_combined j) WHERE copy_no = 1
)
SELECT date_trunc('month', departure_date)::DATE AS departure_month, dep_port_name, arr_port_name,
       count(*) AS tickets, count(*) FILTER (WHERE is_member_flg) AS member_tickets,
       CAST(sum(applied_fare) AS BIGINT) AS revenue
FROM t GROUP BY ALL
