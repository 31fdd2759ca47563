-- Per offer: receipts, views, completions and completion rate (exact, half away from zero).
WITH ev AS (SELECT DISTINCT * FROM offer_events),
c AS (
  SELECT offer_id,
         count(*) FILTER (WHERE event_type = 'offer received') AS r,
         count(*) FILTER (WHERE event_type = 'offer viewed') AS v,
         count(*) FILTER (WHERE event_type = 'offer completed') AS k
  FROM ev WHERE offer_id IS NOT NULL GROUP BY offer_id)
SELECT o.offer_id, o.offer_type, o.difficulty, o.reward, o.duration,
       CAST(coalesce(c.r, 0) AS BIGINT) AS total_received,
       CAST(coalesce(c.v, 0) AS BIGINT) AS total_viewed,
       CAST(coalesce(c.k, 0) AS BIGINT) AS total_completed,
       CAST(((20000 * coalesce(c.k, 0) + coalesce(c.r, 0)) // (2 * NULLIF(coalesce(c.r, 0), 0))) * 0.01
            AS DECIMAL(10,2)) AS completion_rate_pct
FROM offers o LEFT JOIN c ON o.offer_id = c.offer_id
ORDER BY completion_rate_pct DESC NULLS LAST, o.offer_id
