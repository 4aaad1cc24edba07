WITH bands AS (
    SELECT
        ano, sigla_uf, 743 + 25 * floor((score - 743) / 25) AS band_start, count(*) AS students, sum(weight) AS weight
    FROM placed_students
    WHERE weight IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (weight),
    100 * weight / sum(weight) OVER state AS share_pct,
    100 * sum(weight) OVER (state ORDER BY band_start DESC) / sum(weight) OVER state AS at_or_above_pct
FROM bands
WINDOW state AS (PARTITION BY ano, sigla_uf)
