-- uses: answers
SELECT
    a.id AS answer_id,
    a.parent_id AS question_id,
    a.owner_user_id,
    a.score,
    coalesce(q.accepted_answer_id = a.id, false) AS is_accepted,
    a.creation_date,
    floor((epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 1e6)::BIGINT AS latency_seconds,
    len(regexp_extract_all(regexp_replace(a.body, '<[^>]*>', ' ', 'g'), '[^ \t\r\n]+'))
        AS word_count,
    u.reputation AS owner_reputation
FROM answers AS a
LEFT JOIN posts_questions AS q ON q.id = a.parent_id
LEFT JOIN forum_users AS u ON u.id = a.owner_user_id
