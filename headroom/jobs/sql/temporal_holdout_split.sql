SELECT outlet_id, distributor_id, yr, mon, total_volume,
       CASE WHEN is_censored = 1 THEN 'excluded'
            WHEN [yr, mon] = max([yr, mon]) FILTER (is_censored = 0) OVER () THEN 'validation'
            ELSE 'train' END AS split_name
FROM gold_model_input
