WITH sites AS (
    SELECT *, least(commissioned_date + 90, DATE '2025-03-10') AS measured_date
    FROM $placed_towers WHERE commissioned_date < DATE '2025-03-10'
),
days AS (SELECT commissioned_date AS day FROM sites UNION SELECT measured_date FROM sites),
counts AS (
    SELECT day, h3_index, market_id, count(*) AS subscribers, count(*) FILTER (churned) AS churned
    FROM (
        SELECT DISTINCT ON (day, subscriber_id) day, latitude, longitude, churned
        FROM days JOIN subscriber_records ON updated_at < day ORDER BY updated_at DESC
    ) JOIN $position_cells USING (latitude, longitude)
    GROUP BY ALL
),
areas AS (
    SELECT tower_id, day, sum(subscribers)::BIGINT AS people, sum(churned) / sum(subscribers) AS rate
    FROM sites JOIN $cell_distances near USING (latitude, longitude) JOIN counts ON counts.h3_index = near.h3_index
    WHERE distance_km <= 3 GROUP BY ALL
),
whole_markets AS (SELECT market_id, day, sum(churned) / sum(subscribers) AS rate FROM counts GROUP BY ALL)
SELECT s.tower_id, s.market_id, commissioned_date, measured_date,
       a.people AS subscribers_before, b.people AS subscribers_after,
       a.rate AS churn_rate_before, b.rate AS churn_rate_after, a.rate - b.rate AS churn_reduction,
       m.rate - n.rate AS market_churn_reduction
FROM sites s
JOIN areas a ON a.tower_id = s.tower_id AND a.day = commissioned_date
JOIN areas b ON b.tower_id = s.tower_id AND b.day = measured_date
LEFT JOIN whole_markets m ON m.market_id = s.market_id AND m.day = commissioned_date
LEFT JOIN whole_markets n ON n.market_id = s.market_id AND n.day = measured_date
