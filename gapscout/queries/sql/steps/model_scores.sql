-- Walks every tree of the model named in each input row, which has an `id` and a map of `features`.
WITH RECURSIVE nodes AS (
    SELECT model_name, tree_no, unnest(range(len(nodes))) AS position, unnest(nodes, recursive := true) FROM model_trees
),
feature_values AS (
    SELECT id, unnest(map_keys(features)) AS feature_name, unnest(map_values(features)) AS value FROM $input
),
walk AS (
    SELECT id, model_name, tree_no, 0 AS position FROM $input JOIN model_trees USING (model_name)
    UNION ALL
    SELECT id, model_name, tree_no, if(coalesce(value < threshold, missing_left), left_child, right_child)
    -- The outer join fixes the join order; nodes and values alone would pair every row with every split.
    FROM walk JOIN nodes USING (model_name, tree_no, position) LEFT JOIN feature_values USING (id, feature_name)
    WHERE nodes.feature_name IS NOT NULL
)
SELECT id, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_no))) AS score
FROM walk JOIN nodes USING (model_name, tree_no, position) WHERE feature_name IS NULL GROUP BY id
