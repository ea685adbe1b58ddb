-- The current questions that were created or edited within the lookback of the snapshot.
-- uses: current_questions
SELECT
    *,
    creation_date >= (SELECT max(creation_date) FROM posts_questions) - INTERVAL 72 HOURS
        AS is_newly_created
FROM current_questions
WHERE is_newly_created
    OR last_edit_date >= (SELECT max(last_edit_date) FROM posts_questions) - INTERVAL 72 HOURS
