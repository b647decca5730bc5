SELECT file_name, line_no, 'network_inventory' AS domain, record, error FROM $checked_inventory WHERE error IS NOT NULL
