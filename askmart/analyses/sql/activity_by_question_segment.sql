-- uses: questions, answers, posts
WITH per_question AS (
    SELECT
        coalesce(tag_count >= 3, false) AS many_tags,
        coalesce(body_length > 1000, false) AS long_body,
        (SELECT count(*) FROM answers WHERE parent_id = q.question_id) AS answered,
        (
            SELECT count(DISTINCT id) FROM post_comments JOIN posts USING (post_id)
            WHERE posts.question_id = q.question_id
        ) AS commented,
        (
            SELECT count(DISTINCT id) FROM post_votes JOIN posts USING (post_id)
            WHERE posts.question_id = q.question_id
        ) AS voted,
        (
            SELECT count(DISTINCT id) FROM post_votes AS v
            WHERE post_id = q.question_id
                AND v.creation_date::DATE - q.creation_date::DATE BETWEEN 0 AND 6
        ) AS voted_early
    FROM questions AS q
)
SELECT
    many_tags,
    long_body,
    count(*) AS questions,
    sum(answered)::BIGINT AS answers,
    sum(commented)::BIGINT AS comments,
    sum(voted)::BIGINT AS votes,
    sum(voted_early)::BIGINT AS first_week_votes,
    avg(answered) AS answers_per_question,
    avg(voted_early) / 7 AS vote_velocity
FROM per_question
GROUP BY ALL
