SELECT * FROM transactions_history
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no, is_malformed) FROM bronze_ingest_transactions WHERE NOT is_malformed
