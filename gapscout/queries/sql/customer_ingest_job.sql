WITH accounts AS (SELECT DISTINCT ON (subscriber_id) * FROM subscriber_records ORDER BY updated_at DESC)
SELECT h3_index, market_id, count(*) AS subscribers, count(*) FILTER (churned) AS churned_subscribers,
       coalesce(sum(monthly_revenue_usd) FILTER (churned IS NOT TRUE), 0) AS monthly_revenue_usd,
       coalesce(sum(complaints), 0)::BIGINT AS complaints,
       count(*) FILTER (nps BETWEEN 0 AND 10) AS nps_answers,
       count(*) FILTER (nps IN (9, 10)) AS promoters,
       count(*) FILTER (nps BETWEEN 0 AND 6) AS detractors
FROM accounts JOIN $position_cells USING (latitude, longitude)
GROUP BY ALL
