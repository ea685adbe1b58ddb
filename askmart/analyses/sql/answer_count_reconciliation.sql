-- uses: answers
WITH compared AS (
    SELECT
        q.id AS question_id,
        q.answer_count,
        coalesce(counted.n, 0) AS actual_answers,
        q.answer_count IS NOT DISTINCT FROM actual_answers AS count_matches,
        q.accepted_answer_id,
        CASE
            WHEN q.accepted_answer_id IS NULL THEN 'none'
            WHEN accepted.id IS NULL THEN 'missing'
            WHEN accepted.parent_id = q.id THEN 'ok'
            ELSE 'wrong_parent'
        END AS accepted_status
    FROM posts_questions AS q
    LEFT JOIN answers AS accepted ON accepted.id = q.accepted_answer_id
    LEFT JOIN (SELECT parent_id, count(*) AS n FROM answers GROUP BY ALL) AS counted
        ON counted.parent_id = q.id
)
SELECT * FROM compared WHERE NOT (count_matches AND accepted_status IN ('none', 'ok'))
