-- The labelled scores, to be measured per date and density tier.
SELECT *, struct_pack(scenario_date, density_tier) AS scope FROM $labelled_scores
