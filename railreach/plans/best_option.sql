-- The recommended row per valid request: rank 0 of its best-commute ranking.
SELECT request_id, Station, Line, Drive_Min, Drive_Km, Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival,
       Total_Travel_Min
FROM best_commute
WHERE rank = 0
