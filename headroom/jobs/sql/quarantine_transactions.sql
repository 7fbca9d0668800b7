SELECT * FROM tagged_transactions WHERE rejection_reason <> ''
