-- uses: engagement_by_edit_status
SELECT has_been_edited, total_questions, avg_answers_per_question, answer_rate, acceptance_rate
FROM engagement_by_edit_status
