WITH t AS (
  SELECT * FROM (SELECT j.*, row_number() OVER (PARTITION BY j.reservation_id, j.detail_id
                                                 ORDER BY j.departure_date NULLS FIRST, j.arrival_date NULLS FIRST, j.dep_port_name NULLS FIRST, j.arr_port_name NULLS FIRST) AS copy_no
                 FROM int_reservation_combined j) WHERE copy_no = 1
), moves AS (
  SELECT dep_port_name AS port_name, departure_date AS traffic_date, 1 AS dep, 0 AS arr FROM t
  UNION ALL
  SELECT arr_port_name, arrival_date, 0, 1 FROM t
)
SELECT port_name, traffic_date, CAST(sum(dep) AS BIGINT) AS departing,
       CAST(sum(arr) AS BIGINT) AS arriving
FROM moves WHERE traffic_date IS NOT NULL GROUP BY port_name, traffic_date
