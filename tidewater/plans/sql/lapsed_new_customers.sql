SELECT d.passenger_id, d.first_boarding_date, d.boardings
FROM dim_passengers d
WHERE d.first_boarding_date BETWEEN DATE '2024-07-01' AND DATE '2024-08-31'
  AND NOT EXISTS (SELECT 1 FROM fct_ticket_sales t WHERE t.passenger_id = d.passenger_id
                  AND t.departure_date BETWEEN DATE '2024-09-01' AND DATE '2024-11-30')
