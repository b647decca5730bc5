-- The stored predictions priced by how far they lower the score.
SELECT * FROM $reduced(priced_predictions) WHERE scenario_date = DATE '2025-03-03'
