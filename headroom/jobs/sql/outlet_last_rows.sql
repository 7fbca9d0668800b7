-- Each outlet's latest row of the feature table.
SELECT * FROM gold_model_input
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY yr DESC, mon DESC, distributor_id DESC) = 1
