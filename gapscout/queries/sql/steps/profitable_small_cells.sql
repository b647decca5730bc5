-- The listed small cells that reach the default minimum return.
SELECT * FROM $build_list_job WHERE intervention_type = 2 AND roi_ratio >= 0.25
