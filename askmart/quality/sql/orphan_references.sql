-- uses: posts
WITH orphans (foreign_key, missing_id) AS (
    SELECT 'posts_questions.owner_user_id', owner_user_id
    FROM posts_questions ANTI JOIN forum_users AS parent ON owner_user_id = parent.id
    UNION ALL
    SELECT 'posts_answers.owner_user_id', owner_user_id
    FROM posts_answers ANTI JOIN forum_users AS parent ON owner_user_id = parent.id
    UNION ALL
    SELECT 'user_badges.user_id', user_id
    FROM user_badges ANTI JOIN forum_users AS parent ON user_id = parent.id
    UNION ALL
    SELECT 'posts_answers.parent_id', parent_id
    FROM posts_answers ANTI JOIN posts_questions AS parent ON parent_id = parent.id
    UNION ALL
    SELECT 'posts_questions.accepted_answer_id', accepted_answer_id
    FROM posts_questions ANTI JOIN posts_answers AS parent ON accepted_answer_id = parent.id
    UNION ALL
    SELECT 'post_comments.post_id', post_id FROM post_comments ANTI JOIN posts USING (post_id)
    UNION ALL
    SELECT 'post_votes.post_id', post_id FROM post_votes ANTI JOIN posts USING (post_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
