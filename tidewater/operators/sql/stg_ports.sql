SELECT trim(port_id) AS port_id, port_name FROM ports
