SELECT
    date_trunc('month', a.creation_date)::DATE AS creation_month,
    CASE
        WHEN a.parent_id IS NULL OR a.score IS NULL THEN 'quarantined'
        WHEN (a.comment_count >= 0 AND a.creation_date >= '2008-01-01') IS NOT TRUE
            THEN 'quarantined'
        WHEN q.id IS NULL OR u.id IS DISTINCT FROM a.owner_user_id THEN 'warned'
        ELSE 'clean'
    END AS outcome,
    count(DISTINCT a.id) AS answers,
    count(*) - count(DISTINCT a.id) AS redeliveries
FROM posts_answers AS a
LEFT JOIN posts_questions AS q ON q.id = a.parent_id
LEFT JOIN forum_users AS u ON u.id = a.owner_user_id
GROUP BY ALL
