SELECT route_name, count(*) AS tickets, count(*) FILTER (WHERE is_member_flg) AS member_tickets,
       count(*) FILTER (WHERE NOT is_member_flg) AS non_member_tickets,
       (count(*) FILTER (WHERE is_member_flg)) / count(*) AS member_ratio
FROM fct_ticket_sales GROUP BY route_name
