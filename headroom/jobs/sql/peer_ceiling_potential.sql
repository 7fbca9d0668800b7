WITH by_type AS (
    SELECT outlet_type, quantile_cont(total_volume, 0.9) AS p90 FROM gold_model_input WHERE is_censored = 0 GROUP BY ALL
), ceilings AS (
    SELECT outlet_id, outlet_type, historical_max,
           coalesce(p90, (SELECT quantile_cont(total_volume, 0.9) FROM gold_model_input WHERE is_censored = 0))
               AS peer_ceiling
    FROM (SELECT outlet_id, outlet_type, max(total_volume) AS historical_max FROM gold_model_input GROUP BY ALL)
    LEFT JOIN by_type USING (outlet_type)
)
SELECT *, greatest(historical_max, peer_ceiling) AS maximum_monthly_liters FROM ceilings
