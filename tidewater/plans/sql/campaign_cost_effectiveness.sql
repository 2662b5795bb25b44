WITH coupon AS (
  SELECT DISTINCT trim(campaign_id) AS campaign_id, trim(reservation_id) AS reservation_id, discount_amount FROM coupon_uses
), sold AS (
  SELECT c.campaign_id, t.* FROM fct_ticket_sales t
  JOIN (SELECT DISTINCT campaign_id, reservation_id FROM coupon) c USING (reservation_id)
), travelled AS (
  SELECT passenger_id, min(departure_date) AS first_date, max(departure_date) AS last_date
  FROM fct_ticket_sales WHERE passenger_id <> '' GROUP BY ALL
), cost AS (
  SELECT trim(campaign_id) AS campaign_id, max(campaign_cost) AS cost FROM campaigns GROUP BY ALL
), total AS (
  SELECT campaign_id, CAST(cost + coalesce((SELECT sum(discount_amount) FROM coupon c WHERE c.campaign_id = k.campaign_id), 0)
                           AS BIGINT) AS total_cost
  FROM cost k
), result AS (
  SELECT campaign_id,
         (SELECT count(*) FROM sold s WHERE s.campaign_id = k.campaign_id) AS tickets,
         CAST((SELECT coalesce(sum(applied_fare), 0) FROM sold s WHERE s.campaign_id = k.campaign_id) AS BIGINT) AS revenue,
         total_cost,
         (SELECT count(DISTINCT passenger_id) FROM sold s JOIN travelled p USING (passenger_id)
          WHERE s.campaign_id = k.campaign_id AND s.departure_date = p.first_date) AS new_passengers,
         (SELECT count(DISTINCT passenger_id) FROM sold s JOIN travelled p USING (passenger_id)
          WHERE s.campaign_id = k.campaign_id AND s.departure_date = p.first_date AND p.last_date > p.first_date) AS returned
  FROM total k
)
SELECT campaign_id, tickets, revenue, total_cost, revenue::DOUBLE / nullif(total_cost, 0) AS revenue_per_cost,
       new_passengers, returned AS returned_passengers
FROM result
