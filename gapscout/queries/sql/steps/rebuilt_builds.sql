-- The builds from a snapshot made of raw data. Its revenue is a sum of doubles, so ranks are left out.
SELECT * FROM $priced(rebuilt_predictions) WHERE intervention_type > 0 AND score_uplift > 0
