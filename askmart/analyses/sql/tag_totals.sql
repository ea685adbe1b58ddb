-- Each tag's questions and acceptances.
-- uses: question_tags
SELECT tag, count(*) AS questions, count(accepted_answer_id) AS accepted
FROM question_tags
GROUP BY tag
