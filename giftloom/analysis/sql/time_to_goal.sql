-- When each running total first reached its goal.
-- uses: gifts, dim_fundraisers
WITH running AS (
    SELECT fund_id, created_at, sum(face_value) OVER so_far AS total, count(*) OVER so_far AS gifts
    FROM gifts
    WHERE created_at IS NOT NULL AND face_value IS NOT NULL
    WINDOW so_far AS (PARTITION BY fund_id ORDER BY created_at)
)
SELECT
    fund.fund_id,
    goal,
    min(created_at) AS reached_at,
    arg_min(running.gifts, created_at) AS donations_needed,
    (reached_at::DATE - date_created)::INT AS days_to_goal
FROM dim_fundraisers AS fund
LEFT JOIN running ON fund.fund_id = running.fund_id AND total >= goal - 0.005
WHERE isfinite(goal) AND goal > 0
GROUP BY fund.fund_id, goal, date_created
