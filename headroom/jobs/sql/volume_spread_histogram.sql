WITH spreads AS (
    SELECT coalesce(stddev_samp(volume_liters), 0) AS spread
    FROM silver_transactions
    GROUP BY outlet_id
    HAVING spread < 500
), extent AS (
    SELECT if(min(spread) = max(spread), 0.5, 0) AS pad, min(spread) - pad AS low, max(spread) + pad AS high
    FROM spreads
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * ((high - low) / 50) AS lower_edge,
           if(bin_no = 50, high, low + bin_no * ((high - low) / 50)) AS upper_edge
    FROM (SELECT low, high, unnest(range(1, 51))::INT AS bin_no FROM extent)
)
SELECT bin_no, lower_edge, upper_edge, count(spread) AS outlets
FROM bins LEFT JOIN spreads ON spread >= lower_edge AND (spread < upper_edge OR bin_no = 50)
GROUP BY ALL
