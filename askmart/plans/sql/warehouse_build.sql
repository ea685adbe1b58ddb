-- uses: canonical_tags, tag_days, time_spine
SELECT *
FROM (
    VALUES
        ('staging', 'stg_questions', (SELECT count(*) FROM posts_questions)),
        ('staging', 'stg_answers', (SELECT count(*) FROM posts_answers)),
        ('staging', 'stg_users', (SELECT count(*) FROM forum_users)),
        ('staging', 'stg_tags', (SELECT count(*) FROM forum_tags)),
        ('intermediate', 'canonical_tags', (SELECT count(*) FROM canonical_tags)),
        ('marts', 'dim_question', (SELECT count(*) FROM posts_questions)),
        ('marts', 'fact_question', (SELECT count(*) FROM posts_questions)),
        ('marts', 'dim_tags', (SELECT count(*) FROM forum_tags)),
        ('marts', 'fact_tag_daily', (SELECT count(*) FROM tag_days)),
        ('marts', 'time_spine', (SELECT count(*) FROM time_spine))
) AS models (layer, model, row_count)
