SELECT trim(passenger_id) AS passenger_id, min(gender) AS gender, min(residence) AS residence,
       min(birth_date) AS birth_date, count(*) AS rows
FROM passengers
WHERE trim(passenger_id) IS NOT NULL AND trim(passenger_id) <> ''
GROUP BY trim(passenger_id)
