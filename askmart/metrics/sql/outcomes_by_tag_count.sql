-- uses: questions
SELECT
    tag_count,
    count(*) AS total_questions,
    sum(answer_count) / total_questions AS avg_answers_per_question,
    avg(is_answered::INT) AS answer_rate,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM questions
GROUP BY tag_count
