SELECT floor(lat / 0.5)::BIGINT AS cell_y, floor(lng / 0.5)::BIGINT AS cell_x,
       count(*) AS marker_count, avg(lat) AS centre_lat, avg(lng) AS centre_lng
FROM markers
GROUP BY ALL
