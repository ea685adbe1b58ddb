-- uses: refresh_fact_question, refreshed_questions
SELECT
    count(f.question_id) AS fact_rows,
    count(d.question_id) AS dim_rows,
    count(*) - dim_rows AS only_in_fact,
    count(*) - fact_rows AS only_in_dim,
    count(f.question_id) FILTER ((f.accepted_answer_id IS NOT NULL) <> d.has_accepted_answer)
        AS acceptance_mismatches,
    fact_rows = dim_rows AND only_in_fact + only_in_dim = 0 AS passed
FROM refresh_fact_question AS f
FULL JOIN refreshed_questions AS d USING (question_id)
