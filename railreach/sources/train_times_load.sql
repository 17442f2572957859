-- The uploaded train times, every row kept, typed by column name.
SELECT
    stop_name, Line, CAST(Departure_Min AS DOUBLE) AS Departure_Min, CAST(Arrival_Min AS DOUBLE) AS Arrival_Min,
    CAST(Train_Travel_Min AS DOUBLE) AS Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival
FROM train_times
