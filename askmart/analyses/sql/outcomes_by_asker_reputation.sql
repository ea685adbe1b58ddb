-- uses: questions
SELECT
    CASE
        WHEN owner_user_id IS NULL THEN 'anonymous'
        WHEN u.id IS NULL THEN 'deleted'
        WHEN reputation IS NULL OR reputation < 1 THEN 'invalid'
        ELSE 'known'
    END AS asker_status,
    list_max([(10 ** e)::BIGINT FOR e IN range(19) IF (10 ** e)::BIGINT <= reputation])
        AS reputation_from,
    count(*) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM questions
LEFT JOIN forum_users AS u ON u.id = owner_user_id
GROUP BY 1, 2
