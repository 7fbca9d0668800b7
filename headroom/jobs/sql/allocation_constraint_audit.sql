WITH spends AS (
    SELECT c.*, trade_spend FROM spend_candidates c JOIN greedy_spend_plan USING (outlet_id) WHERE is_candidate
), funded AS (
    SELECT outlet_id FROM spends WHERE trade_spend > 0
), rules(rule_name, limit_value, actual, is_ceiling) AS (
    SELECT 'budget', 5000000, coalesce(sum(trade_spend), 0), true FROM spends
    UNION ALL
    SELECT 'spacing', 0, count(*), true FROM candidate_conflict_pairs
    WHERE outlet_a IN (SELECT * FROM funded) AND outlet_b IN (SELECT * FROM funded)
    UNION ALL
    SELECT distributor_id, 1000000, sum(trade_spend), false FROM spends GROUP BY distributor_id
    UNION ALL
    SELECT 'package_' || investment_cost, if(investment_cost = 90000, 10, 20), count(*) FILTER (trade_spend > 0), false
    FROM spends WHERE investment_cost > 15000 GROUP BY investment_cost
)
SELECT rule_name, limit_value::BIGINT AS limit_value, actual::BIGINT AS actual,
       if(is_ceiling, actual <= limit_value, actual >= limit_value) AS is_met
FROM rules
