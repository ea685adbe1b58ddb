-- uses: questions
SELECT
    count(*) AS total_questions,
    count(*) FILTER (tag_count > 1) AS multi_tag_questions,
    count(DISTINCT tags) AS distinct_raw_strings,
    count(DISTINCT tags_group) AS distinct_tag_groups,
    distinct_raw_strings - distinct_tag_groups AS permutations_collapsed,
    count(tags_group) FILTER (spellings > 1) AS questions_rescued,
    1 - distinct_raw_strings / nullif(total_questions, 0) AS compute_saving
FROM (SELECT *, count(DISTINCT tags) OVER (PARTITION BY tags_group) AS spellings FROM questions)
