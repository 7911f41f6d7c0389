-- Mann-Whitney's test of user CTR per experiment, by mid-ranks; p-values by Simpson's rule.
WITH planned AS (
    SELECT * FROM experiments
    WHERE start_date <= end_date AND control_group IS NOT NULL AND treatment_group IS NOT NULL
), units AS (
    SELECT e.experiment_id, f.exp_group = e.treatment_group AS treated,
           count(*) FILTER (f.action = 'like') / nullif(count(*) FILTER (f.action = 'view'), 0) AS ctr
    FROM planned e
    JOIN feed_actions f
      ON f.exp_group IN (e.control_group, e.treatment_group)
     AND CAST(f.time AT TIME ZONE 'UTC' AS DATE) BETWEEN e.start_date AND e.end_date
    GROUP BY e.experiment_id, f.exp_group, e.treatment_group, f.user_id
), ranked AS (
    SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY experiment_id, ctr) - 1) / 2 AS place,
           count(*) OVER (PARTITION BY experiment_id, ctr) AS same
    FROM units WHERE ctr IS NOT NULL
    WINDOW w AS (PARTITION BY experiment_id ORDER BY ctr)
), sums AS (
    SELECT experiment_id, count(*) FILTER (NOT treated) AS n1, count(*) FILTER (treated) AS n2,
           coalesce(sum(place) FILTER (treated), 0) AS places, sum(CAST(same AS DOUBLE) * same - 1) AS ties
    FROM ranked GROUP BY experiment_id
), tested AS (
    SELECT *, places - n2 * (n2 + 1) / 2 AS u, n1 + n2 AS n, CAST(n1 AS DOUBLE) * n2 AS pairs FROM sums
), scored AS (
    SELECT *, (u - pairs / 2) / nullif(sqrt(pairs / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z FROM tested
), tails AS (
    SELECT experiment_id,
           1 - sum(CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * exp(-power(i * abs(z) / 2000, 2) / 2))
               * abs(any_value(z)) / 6000 * 2 / sqrt(2 * pi()) AS p_value
    FROM scored, range(2001) t(i) WHERE z IS NOT NULL GROUP BY experiment_id
)
SELECT experiment_id, n1, n2, u, u / nullif(pairs, 0) AS superiority, z, p_value
FROM scored LEFT JOIN tails USING (experiment_id)
