SELECT trim(route_id) AS route_id, route_name, is_active FROM routes
