-- The first ten leaderboard rows with their rank.
WITH s AS (
SQL_OFFER_SUMMARY
)
SELECT CAST(row_number() OVER (ORDER BY completion_rate_pct DESC NULLS LAST, offer_id) AS INTEGER) AS rank,
       offer_id, offer_type, total_received, total_completed, completion_rate_pct
FROM s ORDER BY rank LIMIT 10
