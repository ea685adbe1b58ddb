-- uses: yearly_comparison
SELECT * EXCLUDE (total_answers, question_to_answer_ratio) FROM yearly_comparison
