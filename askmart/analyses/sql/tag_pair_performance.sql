-- uses: question_tags, tag_totals
WITH pairs AS (
    SELECT
        a.tag AS tag_a,
        b.tag AS tag_b,
        count(*) AS pair_questions,
        avg(a.has_accepted_answer::INT) AS acceptance_rate
    FROM question_tags AS a
    JOIN question_tags AS b ON a.question_id = b.question_id AND a.tag < b.tag
    GROUP BY ALL
)
SELECT
    pairs.*,
    acceptance_rate / nullif(greatest(a.accepted / a.questions, b.accepted / b.questions), 0)
        AS acceptance_gain,
    pair_questions * (SELECT count(*) FROM posts_questions) / (a.questions * b.questions) AS lift
FROM pairs
JOIN tag_totals AS a ON a.tag = tag_a
JOIN tag_totals AS b ON b.tag = tag_b
