-- Outlets with clean coordinates, in degrees and in metres on the market's plane.
SELECT outlet_id, latitude, longitude, 6371008.8e0 * cos(radians(6.9e0)) * radians(longitude) AS x,
       6371008.8e0 * radians(latitude) AS y
FROM silver_outlet_coordinates
WHERE rejection_reason = ''
