WITH pulls AS (
    SELECT n.outlet_id, count(*) AS neighbours, sum((maximum_monthly_liters + 1) / greatest(d, 50) ** 2) AS pull
    FROM candidate_neighbours n JOIN outlet_serving_mart m ON m.outlet_id = neighbour_id
    GROUP BY n.outlet_id
)
SELECT outlet_id, c.volume_lift, investment_cost, neighbours,
       if(pull > 0, (c.volume_lift + 1) / 2500 / pull, 1) AS huff_share,
       c.volume_lift * (1 + huff_share) * if(is_isolated_goldmine = 1, 1.2, 1) AS strategic_score
FROM spend_candidates c JOIN pulls USING (outlet_id) JOIN outlet_serving_mart USING (outlet_id)
