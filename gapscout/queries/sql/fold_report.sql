SELECT feature_date, count(*) AS n_samples, avg(coverage_gap_label) AS label_positive_rate, 33::BIGINT AS n_features,
       count(DISTINCT block_id) AS n_blocks, 5::BIGINT AS n_folds, greatest(1, n_blocks // 5) AS avg_fold_size,
       min(block_size) AS min_fold_samples, if(n_blocks = 1, 0, least(5, n_blocks)) AS usable_folds
FROM (SELECT *, count(*) OVER (PARTITION BY feature_date, block_id) AS block_size FROM $labelled_cells)
GROUP BY feature_date
