SELECT outlet_id AS outlet_a, neighbour_id AS outlet_b, d AS distance_m
FROM candidate_neighbours
WHERE is_candidate AND outlet_id < neighbour_id AND d <= 500
