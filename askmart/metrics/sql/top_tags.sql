-- uses: tag_days
SELECT
    tag_name,
    "count" AS tag_volume,
    sum(total_questions)::BIGINT AS tag_total_questions,
    sum(total_answers)::BIGINT AS tag_total_answers,
    sum(questions_with_accepted_answer)::BIGINT AS tag_questions_with_accepted_answer,
    tag_questions_with_accepted_answer / tag_total_questions AS tag_acceptance_rate
FROM tag_days
JOIN forum_tags USING (tag_name)
WHERE tag_volume > 10000
GROUP BY tag_name, tag_volume
ORDER BY tag_acceptance_rate DESC, tag_name
LIMIT 10
