-- uses: tag_totals
WITH overall AS (
    SELECT
        *,
        count(*) OVER () AS tags,
        sum(questions) OVER () AS total,
        sum(accepted) OVER () / total AS prior_mean
    FROM tag_totals
), moments AS (
    SELECT
        *,
        sum(questions * (accepted / questions - prior_mean) ** 2) OVER () AS spread,
        total - (tags - 1) - sum(questions ** 2) OVER () / total AS divisor,
        if(
            prior_mean IN (0, 1) OR divisor <= 0,
            0,
            (spread / (prior_mean * (1 - prior_mean)) - (tags - 1)) / divisor
        ) AS estimate
    FROM overall
)
SELECT
    tag,
    questions,
    accepted,
    prior_mean,
    1 / least(greatest(estimate, 0.000001), 0.5) - 1 AS prior_strength,
    (accepted + prior_strength * prior_mean) / (questions + prior_strength) AS smoothed_rate
FROM moments
