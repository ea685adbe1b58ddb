-- uses: posts
WITH votes AS (
    SELECT DISTINCT *, CASE vote_type_id WHEN 2 THEN 1 WHEN 3 THEN -1 ELSE 0 END AS change
    FROM post_votes
)
SELECT
    id AS vote_id, post_id, question_id, vote_type_id, creation_date,
    change::BIGINT AS score_change,
    if(post_id IS NULL, NULL, sum(change) OVER history)::BIGINT AS running_score
FROM votes
LEFT JOIN posts USING (post_id)
WINDOW history AS (PARTITION BY post_id ORDER BY creation_date NULLS FIRST, id)
