SELECT outlet_id, row_number() OVER (ORDER BY round(historical_max, 6), outlet_id) AS size_rank, historical_max,
       maximum_monthly_liters, maximum_monthly_liters - historical_max AS growth_gap, growth_gap > 0.000001 AS has_gap,
       latitude, longitude
FROM peer_ceiling_potential LEFT JOIN outlet_points USING (outlet_id)
