-- uses: cohort_years
SELECT
    question_year,
    sum(asked)::BIGINT AS total_questions,
    sum(accepted)::BIGINT AS questions_with_accepted,
    questions_with_accepted / total_questions AS acceptance_rate,
    lag(sum(accepted) / sum(asked)) OVER (ORDER BY question_year) AS prev_year_rate,
    acceptance_rate - prev_year_rate AS yoy_change,
    yoy_change / nullif(prev_year_rate, 0) AS yoy_pct_change
FROM cohort_years
GROUP BY question_year
