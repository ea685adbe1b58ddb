-- uses: answers
WITH written AS (
    SELECT owner_user_id, score, creation_date, 'question' AS kind FROM posts_questions
    UNION ALL
    SELECT
        a.owner_user_id, a.score, a.creation_date,
        if(q.accepted_answer_id = a.id, 'accepted answer', 'answer')
    FROM answers AS a
    LEFT JOIN posts_questions AS q ON q.id = a.parent_id
)
SELECT
    u.id AS user_id,
    u.reputation,
    count(*) FILTER (kind = 'question') AS questions_asked,
    count(*) FILTER (kind <> 'question') AS answers_posted,
    count(*) FILTER (kind = 'accepted answer') AS answers_accepted,
    (SELECT count(DISTINCT b.id) FROM user_badges AS b WHERE b.user_id = u.id) AS badges,
    coalesce(sum(score), 0)::BIGINT AS post_score,
    min(written.creation_date) AS first_post_at,
    max(written.creation_date) AS last_post_at
FROM forum_users AS u
LEFT JOIN written ON owner_user_id = u.id
GROUP BY u.id, u.reputation
