SELECT scope AS model_name, cells, roc_auc, gap_precision, gap_recall, f1, gap_recall >= 0.70 AS passed,
       passed AND row_number() OVER (ORDER BY passed DESC, roc_auc DESC NULLS LAST, scope <> 'champion', scope) = 1
           AS promoted
FROM $score_quality(scores_by_model)
