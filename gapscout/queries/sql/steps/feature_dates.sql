-- The stored snapshot dates and the date that is rebuilt.
SELECT feature_date FROM feature_snapshots UNION SELECT DATE '2025-02-24'
