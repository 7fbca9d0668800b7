WITH floors AS (
    SELECT outlet_id, priority, investment_cost AS cost,
           row_number() OVER (PARTITION BY cost ORDER BY priority)
               <= CASE cost WHEN 90000 THEN 10 WHEN 40000 THEN 20 ELSE 0 END
           OR sum(cost) OVER (PARTITION BY distributor_id ORDER BY priority) - cost < 1000000 AS is_floor
    FROM spaced_candidate_selection JOIN spend_candidates USING (outlet_id)
    WHERE is_kept
), funded AS (
    SELECT outlet_id, cost, if(is_floor, 'floor', 'fill') AS phase
    FROM floors
    QUALIFY sum(cost) OVER (ORDER BY is_floor DESC, priority) <= 5000000
)
SELECT outlet_id, distributor_id, volume_lift, coalesce(cost, 0) AS trade_spend, coalesce(phase, 'none') AS funded_by
FROM spend_candidates LEFT JOIN funded USING (outlet_id)
