-- Welch's test of user CTR between groups 1 and 2, 2022-11-02 to 2022-11-08; p-value by Simpson's rule.
WITH
    units AS (
        SELECT exp_group, user_id,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
        FROM feed_actions
        WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
        GROUP BY ALL
    ),
    moments AS (
        SELECT 'ctr' AS metric, 1 AS control_group, 2 AS treatment_group,
        CAST(count(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 1) AS BIGINT) AS n1,
        CAST(count(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 2) AS BIGINT) AS n2,
        avg(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 1) AS mean1,
        avg(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 2) AS mean2,
        var_samp(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 1) AS var1,
        var_samp(CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END) FILTER (WHERE exp_group = 2) AS var2
        FROM units
    ),
    stats AS (
        SELECT *, var1 / n1 AS v1, var2 / n2 AS v2 FROM moments
    ),
    tests AS (
        SELECT *,
               CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 + v2 > 0 THEN (mean1 - mean2) / sqrt(v1 + v2) END AS t,
               CASE WHEN n1 >= 2 AND n2 >= 2 AND v1 + v2 > 0
                    THEN (v1 + v2) * (v1 + v2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1)) END AS df
        FROM stats
    ),
    simpson AS (
        SELECT metric, t, df,
               atan(abs(t) / sqrt(df)) AS theta,
               sum(CASE WHEN i = 0 OR i = 200 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                   * pow(cos(i * atan(abs(t) / sqrt(df)) / 200), df - 1)) AS weighted
        FROM tests, range(0, 201) AS r(i)
        WHERE t IS NOT NULL
        GROUP BY ALL
    ),
    pvals AS (
        SELECT metric, 1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * theta / 200 / 3 * weighted AS p_value
        FROM simpson
    )
SELECT metric, control_group, treatment_group, n1, n2, mean1, mean2, var1, var2, t, df, p_value
FROM tests LEFT JOIN pvals USING (metric)
