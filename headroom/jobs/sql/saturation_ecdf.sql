WITH outlets AS (
    SELECT province, competitive_saturation_index AS saturation, count(*) OVER (PARTITION BY province) AS everyone
    FROM outlet_serving_mart
)
SELECT DISTINCT province, saturation, count(*) OVER (PARTITION BY province, saturation) AS outlets,
       cume_dist() OVER (area ORDER BY saturation) AS cumulative_share,
       quantile_cont(saturation, 0.85) OVER area AS p85_threshold, 100 * count(*) OVER area / everyone AS contested_pct
FROM outlets
WHERE saturation > 0
WINDOW area AS (PARTITION BY province)
