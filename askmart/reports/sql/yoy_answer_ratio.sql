-- uses: cohort_years
SELECT
    question_year,
    sum(asked)::BIGINT AS total_questions,
    sum(answers)::BIGINT AS total_answers,
    total_answers / total_questions AS question_to_answer_ratio,
    lag(sum(answers) / sum(asked)) OVER (ORDER BY question_year) AS prev_year_ratio,
    question_to_answer_ratio - prev_year_ratio AS yoy_change,
    yoy_change / nullif(prev_year_ratio, 0) AS yoy_pct_change
FROM cohort_years
GROUP BY question_year
