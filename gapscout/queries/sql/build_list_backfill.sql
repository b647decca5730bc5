SELECT * FROM $ranked(priced_predictions)
