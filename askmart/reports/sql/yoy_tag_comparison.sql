-- uses: cohort_years
SELECT
    this.tag,
    this.question_year,
    this.asked AS total_questions,
    this.answers AS total_answers,
    this.answers / this.asked AS question_to_answer_ratio,
    earlier.answers / earlier.asked AS prev_year_ratio,
    question_to_answer_ratio - prev_year_ratio AS ratio_yoy_change,
    this.accepted AS questions_with_accepted,
    this.accepted / this.asked AS acceptance_rate,
    earlier.accepted / earlier.asked AS prev_year_acceptance_rate,
    acceptance_rate - prev_year_acceptance_rate AS acceptance_yoy_change
FROM cohort_years AS this
ASOF LEFT JOIN cohort_years AS earlier
    ON this.tag = earlier.tag AND this.question_year > earlier.question_year
