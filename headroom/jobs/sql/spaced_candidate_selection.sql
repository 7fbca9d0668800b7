WITH RECURSIVE ranked AS (
    SELECT outlet_id,
           row_number() OVER (ORDER BY strategic_score / investment_cost DESC, strategic_score DESC, outlet_id)
               AS priority
    FROM candidate_strategic_scores
), rivals AS MATERIALIZED (
    SELECT a.outlet_id, a.priority, list(b.priority) AS near
    FROM candidate_neighbours JOIN ranked a USING (outlet_id) JOIN ranked b ON b.outlet_id = neighbour_id
    WHERE d <= 500
    GROUP BY ALL
), walk(done, kept) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT priority, if(list_has_any(kept, near), kept, list_append(kept, priority))
    FROM walk JOIN rivals ON priority = done + 1
), decided AS (
    SELECT outlet_id, priority, list_min(list_intersect(near, kept)) AS winner
    FROM rivals JOIN walk ON done = (SELECT count(*) FROM ranked)
)
SELECT d.outlet_id, d.priority, winner = d.priority AS is_kept, nullif(w.outlet_id, d.outlet_id) AS blocked_by
FROM decided d JOIN ranked w ON w.priority = winner
