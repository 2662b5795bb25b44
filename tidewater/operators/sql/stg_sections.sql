SELECT trim(route_id) AS route_id, dep_section_seq, arr_section_seq,
       trim(departure_port_id) AS departure_port_id, trim(arrival_port_id) AS arrival_port_id,
       travel_time_minutes
FROM sections
