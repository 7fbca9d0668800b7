-- Every candidate with every western outlet within 2000 metres, itself included.
WITH located AS (SELECT * FROM spend_candidates JOIN outlet_points USING (outlet_id))
SELECT a.outlet_id, b.outlet_id AS neighbour_id, b.is_candidate, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS d
FROM located a JOIN located b ON b.y BETWEEN a.y - 2001 AND a.y + 2001
WHERE a.is_candidate AND d <= 2000
