-- uses: question_tags
WITH RECURSIVE subsets (question_id, has_accepted_answer, members) AS (
    SELECT question_id, has_accepted_answer, [tag] FROM question_tags
    UNION ALL
    SELECT question_id, subsets.has_accepted_answer, list_append(members, tag)
    FROM subsets
    JOIN question_tags USING (question_id)
    WHERE tag > members[-1] AND len(members) < 5
)
SELECT
    array_to_string(members, '|') AS tag_set,
    len(members) AS set_size,
    count(*) AS questions,
    count(*) / (SELECT count(*) FROM posts_questions) AS support,
    avg(has_accepted_answer::INT) AS acceptance_rate
FROM subsets
GROUP BY members
HAVING count(*) >= 2 AND 1000 * count(*) >= (SELECT count(*) FROM posts_questions)
