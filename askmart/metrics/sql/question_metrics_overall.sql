SELECT
    count(DISTINCT id) AS total_questions,
    sum(answer_count)::BIGINT AS total_answers,
    count(accepted_answer_id) AS questions_with_accepted_answer,
    count(*) FILTER (answer_count > 0) AS questions_with_answers,
    sum(view_count)::BIGINT AS total_views,
    sum(comment_count)::BIGINT AS total_comments,
    sum(score)::BIGINT AS total_score,
    sum(favorite_count)::BIGINT AS total_favorites,
    questions_with_accepted_answer / nullif(total_questions, 0) AS acceptance_rate,
    total_answers / total_questions AS question_to_answer_ratio,
    total_answers / total_questions AS avg_answers_per_question,
    questions_with_answers / nullif(total_questions, 0) AS answer_rate,
    total_views / total_questions AS avg_views_per_question,
    total_comments / total_questions AS avg_comments_per_question,
    total_score / total_questions AS avg_score_per_question
FROM posts_questions
