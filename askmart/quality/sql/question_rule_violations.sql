-- uses: questions
WITH cells AS (
    FROM (
        SELECT
            question_id, title, tags, title_length::VARCHAR AS title_length,
            tag_count::VARCHAR AS tag_count, score::VARCHAR AS score,
            view_count::VARCHAR AS view_count, answer_count::VARCHAR AS answer_count,
            comment_count::VARCHAR AS comment_count, favorite_count::VARCHAR AS favorite_count,
            strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date
        FROM questions
    ) UNPIVOT INCLUDE NULLS (found FOR subject IN (COLUMNS(* EXCLUDE question_id)))
)
SELECT question_id, if(found IS NULL, 'not_null', 'minimum') AS kind, subject, found
FROM cells
WHERE CASE
    WHEN found IS NULL THEN subject <> 'favorite_count'
    WHEN subject = 'creation_date' THEN found < '2008'
    WHEN subject = 'title_length' THEN found = '0'
    ELSE subject LIKE '%count' AND found LIKE '-%'
END
