-- uses: tag_days
SELECT
    tag_name, date_day, broken_rule, total_questions, total_answers,
    questions_with_accepted_answer, questions_with_answers
FROM (
    SELECT *, unnest([
        if(questions_with_accepted_answer > total_questions, 'accepted_exceeds_total', NULL),
        if(questions_with_answers > total_questions, 'answered_exceeds_total', NULL),
        if(total_answers < questions_with_answers, 'answers_below_answered', NULL)
    ]) AS broken_rule
    FROM tag_days
)
WHERE broken_rule IS NOT NULL
