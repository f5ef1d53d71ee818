SELECT floor(lat * 16)::BIGINT + step // 5 - 2 AS cell_y,
       floor(lng * 16)::BIGINT + step % 5 - 2 AS cell_x,
       sum([1, 4, 6, 4, 1][step // 5 + 1] * [1, 4, 6, 4, 1][step % 5 + 1]) / 256 AS density
FROM (SELECT lat, lng, unnest(range(25)) AS step FROM markers)
GROUP BY ALL
