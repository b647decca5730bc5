SELECT scope.*, * EXCLUDE (scope) FROM $score_quality(scores_by_tier)
