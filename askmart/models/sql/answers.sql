-- The answers without redeliveries.
SELECT DISTINCT * FROM posts_answers
