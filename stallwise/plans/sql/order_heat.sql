SELECT lat, lng, count(*) AS order_count FROM markers GROUP BY ALL
