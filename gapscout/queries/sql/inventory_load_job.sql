SELECT * EXCLUDE (export_date, record, error) FROM $checked_inventory WHERE error IS NULL
