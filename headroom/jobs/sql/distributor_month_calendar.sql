SELECT * FROM month_features SEMI JOIN silver_transactions USING (distributor_id, yr, mon)
