SELECT scope AS scenario_date, cells, gap_cells, roc_auc, average_precision FROM $score_quality(scores_by_run)
