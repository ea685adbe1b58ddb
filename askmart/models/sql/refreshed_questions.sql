-- The snapshot with the recently created or edited questions merged in.
-- uses: questions, recent_questions
SELECT * FROM recent_questions
UNION ALL BY NAME
SELECT * FROM questions ANTI JOIN recent_questions USING (question_id)
