-- The labelled scores, to be measured per date.
SELECT *, scenario_date AS scope FROM $labelled_scores
