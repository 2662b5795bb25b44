SELECT reservation_id, detail_id,
       date_diff('day', reservation_date, departure_date) AS lead_days,
       date_diff('week', reservation_date, departure_date) AS lead_weeks,
       (year(departure_date) * 12 + month(departure_date))
         - (year(reservation_date) * 12 + month(reservation_date)) AS lead_months,
       (year(departure_date) * 4 + quarter(departure_date))
         - (year(reservation_date) * 4 + quarter(reservation_date)) AS lead_quarters,
       year(departure_date) - year(reservation_date) AS lead_years
FROM int_reservation_combined
