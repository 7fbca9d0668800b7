SELECT outlet_id, driver_group, gravity,
       100 * cume_dist() OVER (PARTITION BY driver_group ORDER BY gravity) AS percentile_rank
FROM outlet_group_gravities
