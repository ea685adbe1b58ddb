-- The newest version of each question that still exists.
-- uses: question_versions
SELECT *
FROM question_versions
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY change_id DESC NULLS LAST) = 1
    AND NOT is_deleted
