SELECT DISTINCT *
FROM geolocation
