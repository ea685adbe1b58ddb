-- uses: fact_votes
SELECT
    question_id,
    creation_date::DATE AS vote_day,
    count(*) AS votes,
    count(*) FILTER (vote_type_id = 2) AS up_votes,
    count(*) FILTER (vote_type_id = 3) AS down_votes,
    sum(score_change)::BIGINT AS net_score
FROM fact_votes
WHERE question_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY ALL
