-- uses: questions
SELECT
    tags_group,
    tag_count,
    (sum(count(*)) OVER (PARTITION BY tags_group))::BIGINT AS tag_combination_volume,
    count(*) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    count(accepted_answer_id) / total_questions AS acceptance_rate
FROM questions
GROUP BY tags_group, tag_count
QUALIFY tag_combination_volume > 1000
ORDER BY acceptance_rate DESC, tags_group NULLS FIRST, tag_count NULLS FIRST
LIMIT 10
