SELECT n.* EXCLUDE (line_count), lazy_rep_flag FROM netted_transactions n JOIN lazy_rep_outlets USING (outlet_id)
