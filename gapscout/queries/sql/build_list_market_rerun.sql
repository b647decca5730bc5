SELECT *, market_id IN (FROM $largest_market) AS was_rerun FROM $ranked(priced_rerun)
