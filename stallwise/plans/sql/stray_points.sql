WITH medians AS (
    SELECT geolocation_zip_code_prefix, median(geolocation_lat) AS median_lat,
           median(geolocation_lng) AS median_lng
    FROM typed_points
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT customer_zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
       greatest(abs(lat - median_lat), abs(lng - median_lng)) AS degrees_off,
       count(*) AS marker_count
FROM locations JOIN medians USING (geolocation_zip_code_prefix)
WHERE lat IS NOT NULL AND lng IS NOT NULL AND degrees_off > 1
GROUP BY ALL
