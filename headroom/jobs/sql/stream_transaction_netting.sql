SELECT * FROM netted_transactions
