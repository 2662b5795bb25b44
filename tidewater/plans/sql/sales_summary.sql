SELECT route_name, date_trunc('month', departure_date)::DATE AS departure_month, passenger_type,
       CAST(grouping(route_name) + grouping(date_trunc('month', departure_date)::DATE)
            + grouping(passenger_type) AS INTEGER) AS grouping_level,
       count(*) AS tickets, CAST(sum(applied_fare) AS BIGINT) AS revenue
FROM fct_ticket_sales
GROUP BY ROLLUP (route_name, date_trunc('month', departure_date)::DATE, passenger_type)
