-- uses: questions
SELECT
    owner_user_id,
    count(*) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate,
    sum(view_count)::BIGINT AS total_views,
    sum(score)::BIGINT AS total_score,
    total_score / total_questions AS avg_score_per_question
FROM questions
GROUP BY owner_user_id
