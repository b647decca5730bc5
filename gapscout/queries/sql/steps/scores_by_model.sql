-- Each saved model's scores of the newest labelled cells.
SELECT model_name AS scope, score, coverage_gap_label = 1 AS is_gap
FROM $labelled_inputs JOIN $model_scores(labelled_inputs) USING (id)
