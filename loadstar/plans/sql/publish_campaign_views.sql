-- The leaderboard as published under the name top_offers.
WITH s AS (
SQL_OFFER_SUMMARY
)
SELECT offer_id, offer_type, total_received, total_completed, completion_rate_pct FROM s
ORDER BY completion_rate_pct DESC NULLS LAST, offer_id
