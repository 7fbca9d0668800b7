WITH fractions AS (
    SELECT strategic_score, investment_cost, trade_spend, 5000000 + investment_cost
           - sum(investment_cost) OVER (ORDER BY strategic_score / investment_cost DESC, outlet_id) AS money_left
    FROM candidate_strategic_scores JOIN greedy_spend_plan USING (outlet_id)
)
SELECT count(*) AS candidates,
       coalesce(sum(strategic_score * least(1, greatest(0, money_left / investment_cost))), 0) AS upper_bound,
       coalesce(sum(trade_spend), 0)::BIGINT AS plan_spend,
       coalesce(sum(strategic_score) FILTER (trade_spend > 0), 0) AS plan_score,
       plan_score / nullif(upper_bound, 0) AS attained_share
FROM fractions
