-- Scheduled trains as an upload gives them back: empty texts are null.
SELECT target_date, deadline_min, nullif(stop_name, '') AS stop_name, nullif(Line, '') AS Line, Departure_Min, Arrival_Min,
       Train_Travel_Min, Scheduled_Departure, Scheduled_Arrival
FROM scheduled_train_times
