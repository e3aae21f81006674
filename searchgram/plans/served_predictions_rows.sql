-- Every row of the prediction table as stored.
SELECT origin, predict, count FROM served_predictions
