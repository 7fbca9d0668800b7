-- The rejection reasons, empty or not, of every raw row of every dataset.
SELECT 'transactions' AS dataset, rejection_reason FROM tagged_transactions
UNION ALL SELECT 'outlet_master', rejection_reason FROM silver_outlet_master
UNION ALL SELECT 'outlet_coordinates', rejection_reason FROM silver_outlet_coordinates
UNION ALL SELECT 'distributor_seasonality', rejection_reason FROM silver_seasonality
UNION ALL SELECT 'holiday_list', rejection_reason FROM silver_holidays
UNION ALL SELECT 'poi', rejection_reason FROM silver_pois
