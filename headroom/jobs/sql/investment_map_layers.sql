SELECT outlet_id, latitude, longitude, province, dynamic_tier, volume_lift, trade_spend,
       if(trade_spend > 0, 'funded', 'background') AS layer, if(trade_spend > 0, 500, NULL) AS territory_radius_m,
       if(province = 'Western', 'dense', 'sparse') AS density_class
FROM outlet_spend
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
