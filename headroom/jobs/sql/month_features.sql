-- Calendar features of the months in which a distributor sold, and of its January 2026.
WITH months AS (
    SELECT distributor_id, yr, mon FROM silver_transactions
    UNION SELECT distributor_id, 2026, 1 FROM silver_transactions
)
SELECT distributor_id, yr, mon, coalesce(s.seasonality_index, 'Moderate') AS seasonality_index,
       (SELECT count(*) FROM silver_holidays h
        WHERE h.rejection_reason = '' AND year(dt) = yr AND month(dt) = mon)::INT AS holiday_count,
       if(yr BETWEEN 1 AND 9999, len([n FOR n IN range(1, 32) IF isodow(try(make_date(yr, mon, n))) >= 6]), 0)::INT
           AS number_of_weekends,
       if(mon IN (3, 4), 1, 0) AS is_cultural_month, if(s.seasonality_index = 'Favorable', 1, 0) AS is_high_season
FROM months LEFT JOIN (SELECT * FROM silver_seasonality WHERE rejection_reason = '') s USING (distributor_id, yr, mon)
