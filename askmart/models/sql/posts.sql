-- Questions and answers with the question that each belongs to.
-- uses: answers
SELECT id AS post_id, id AS question_id, creation_date AS posted_at FROM posts_questions
UNION ALL
SELECT id, parent_id, creation_date FROM answers ANTI JOIN posts_questions USING (id)
