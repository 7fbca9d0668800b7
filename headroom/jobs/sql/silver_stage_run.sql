SELECT dataset, count(rejection_reason) AS input_rows, count(*) FILTER (rejection_reason = '') AS clean_rows,
       count(*) FILTER (rejection_reason <> '') AS rejected_rows,
       if(dataset = 'transactions', (SELECT count(*) FROM netted_transactions), clean_rows) AS silver_rows
FROM (VALUES ('transactions'), ('outlet_master'), ('outlet_coordinates'), ('distributor_seasonality'),
             ('holiday_list'), ('poi')) datasets(dataset)
LEFT JOIN dataset_reasons USING (dataset)
GROUP BY dataset
