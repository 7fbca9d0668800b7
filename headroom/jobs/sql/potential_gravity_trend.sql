SELECT coalesce(area, 'All') AS province, count(*) AS outlets, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM (SELECT province AS area, total_driver_gravity AS x, maximum_monthly_liters AS y FROM outlet_serving_mart)
GROUP BY ROLLUP (area)
