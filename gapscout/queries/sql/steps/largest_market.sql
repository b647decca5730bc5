-- The market that is rerun by default.
SELECT market_id FROM $current_predictions WHERE scenario_date = DATE '2025-03-03'
GROUP BY market_id ORDER BY count(*) DESC, market_id LIMIT 1
