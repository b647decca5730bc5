SELECT * FROM $build_list_backfill WHERE scenario_date = DATE '2025-03-03'
