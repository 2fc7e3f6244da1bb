-- The place of each zip prefix, in radians.
SELECT zip, radians(quantile_disc(lat, 0.5)) AS lat, radians(quantile_disc(lng, 0.5)) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip,
                    geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
GROUP BY zip
