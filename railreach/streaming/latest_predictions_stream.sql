-- After all snapshot files have landed, the current-predictions table equals the latest predictions.
SELECT * FROM latest_stop_predictions
