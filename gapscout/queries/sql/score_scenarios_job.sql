SELECT * EXCLUDE (revenue_per_km2) FROM $newest_predictions
