WITH cells AS (
    SELECT coalesce(nullif(outlet_size, ''), 'Unknown') AS outlet_size, dynamic_tier, count(*) AS master_rows
    FROM silver_outlet_master
    GROUP BY ALL
)
SELECT *, master_rows / sum(master_rows) OVER (PARTITION BY outlet_size) AS share_of_size,
       outlet_size = 'Small' AND dynamic_tier = 'Tier_1_ExtraLarge' AS is_decayed
FROM cells
