-- uses: question_tags
WITH shares AS (
    SELECT tag, q.answer_count, q.view_count, 1 / count(*) OVER (PARTITION BY q.id) AS weight
    FROM posts_questions AS q
    LEFT JOIN question_tags ON question_id = q.id
)
SELECT
    tag,
    count(*) AS questions,
    sum(weight) AS weighted_questions,
    sum(weight * greatest(answer_count, 0)) AS weighted_answers,
    sum(weight * greatest(view_count, 0)) AS weighted_views
FROM shares
GROUP BY tag
