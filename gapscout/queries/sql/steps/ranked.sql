-- The priced builds that improve on their baseline, ranked within each date.
SELECT *,
       rank() OVER (PARTITION BY scenario_date, market_id ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_in_market,
       rank() OVER (PARTITION BY scenario_date ORDER BY roi_ratio DESC NULLS LAST) AS roi_rank_global
FROM $input WHERE intervention_type > 0 AND score_uplift > 0
