-- Each listed cell's build with the highest known return.
SELECT DISTINCT ON (h3_index) * FROM $build_list_job WHERE roi_ratio IS NOT NULL
ORDER BY roi_ratio DESC, intervention_type
