SELECT zoom::INT AS zoom, floor(lat / width)::BIGINT AS cell_y, floor(lng / width)::BIGINT AS cell_x,
       count(*) AS marker_count, count(DISTINCT order_id) AS order_count,
       avg(lat) AS centre_lat, avg(lng) AS centre_lng
FROM (SELECT *, 4 / pow(2, zoom - 4) AS width FROM (SELECT *, unnest(range(4, 14)) AS zoom FROM markers))
GROUP BY ALL
