-- The serving mart with each outlet's spend under the reproducible plan.
SELECT m.*, coalesce(trade_spend, 0) AS trade_spend, funded_by IS NOT NULL AS in_plan
FROM outlet_serving_mart m LEFT JOIN greedy_spend_plan USING (outlet_id)
