-- Histograms of user CTR and linearized likes per A/B experiment and group on shared automatic bins.
WITH
    registry AS (
        SELECT experiment_id, start_date, end_date, control_group, treatment_group, kind
        FROM experiments
        WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND control_group IS NOT NULL AND treatment_group IS NOT NULL
    ),
    exp_units AS (
        SELECT r.experiment_id, a.exp_group, a.user_id,
               CAST(count(*) FILTER (WHERE a.action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE a.action = 'view') AS BIGINT) AS views
        FROM feed_actions a
        JOIN registry r ON a.exp_group IN (r.control_group, r.treatment_group)
         AND CAST(timezone('UTC', a.time) AS DATE) BETWEEN r.start_date AND r.end_date
        GROUP BY ALL
    ),
    ab_units AS (
        SELECT u.*, r.control_group, CASE WHEN u.views = 0 THEN NULL ELSE CAST(u.likes AS DOUBLE) / u.views END AS ctr
        FROM exp_units u JOIN registry r USING (experiment_id) WHERE r.kind = 'ab'
    ),
    control AS (
        SELECT experiment_id, CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(likes) AS DOUBLE) / sum(views) END AS control_ctr
        FROM ab_units WHERE exp_group = control_group GROUP BY 1
    ),
    vals_all AS (
        SELECT experiment_id, 'ctr' AS metric, exp_group, ctr AS v FROM ab_units
        UNION ALL
        SELECT u.experiment_id, 'linearized_likes', exp_group, likes - views * control_ctr
        FROM ab_units u LEFT JOIN control c USING (experiment_id)
    ),
    vals AS (SELECT * FROM vals_all WHERE v IS NOT NULL),
    stats AS (
        SELECT experiment_id, metric, count(*) AS n, min(v) AS lo_edge, max(v) AS hi_edge,
               quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75
        FROM vals GROUP BY experiment_id, metric
    ),
    layout AS (
        SELECT experiment_id, metric, n, lo_edge, hi_edge,
               CASE WHEN hi_edge > lo_edge THEN greatest(1, CAST(ceil((hi_edge - lo_edge) / (
                   CASE WHEN q75 - q25 > 0
                        THEN least(2.0 * (q75 - q25) * pow(CAST(n AS DOUBLE), -1.0 / 3.0), (hi_edge - lo_edge) / (log2(CAST(n AS DOUBLE)) + 1.0))
                        ELSE (hi_edge - lo_edge) / (log2(CAST(n AS DOUBLE)) + 1.0) END)) AS INTEGER))
                    ELSE 1 END AS bins
        FROM stats
    ),
    placed AS (
        SELECT v.*, l.lo_edge, l.hi_edge, l.bins,
               CASE WHEN l.hi_edge > l.lo_edge
                    THEN least(CAST(floor((v.v - l.lo_edge) * (l.bins / (l.hi_edge - l.lo_edge))) AS INTEGER), l.bins - 1)
                    ELSE 0 END AS b0
        FROM vals v JOIN layout l ON v.experiment_id = l.experiment_id AND v.metric = l.metric
    ),
    edged AS (
        SELECT *,
               CASE WHEN b0 >= bins THEN hi_edge ELSE b0 * ((hi_edge - lo_edge) / bins) + lo_edge END AS e0,
               CASE WHEN b0 + 1 >= bins THEN hi_edge ELSE (b0 + 1) * ((hi_edge - lo_edge) / bins) + lo_edge END AS e1
        FROM placed
    ),
    binned AS (
        SELECT *, CASE WHEN v < e0 THEN b0 - 1 WHEN v >= e1 AND b0 <> bins - 1 THEN b0 + 1 ELSE b0 END + 1 AS bin
        FROM edged
    ),
    counts AS (SELECT experiment_id, metric, exp_group, bin, count(*) AS n FROM binned GROUP BY ALL),
    groups AS (SELECT DISTINCT experiment_id, metric, exp_group FROM vals_all),
    grid AS (
        SELECT g.*, l.lo_edge, l.hi_edge, l.bins, r.bin
        FROM groups g JOIN layout l ON g.experiment_id = l.experiment_id AND g.metric = l.metric, LATERAL (SELECT range AS bin FROM range(1, l.bins + 1)) r
    )
SELECT g.experiment_id, g.metric, g.exp_group, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.bin - 1 >= g.bins THEN g.hi_edge ELSE (g.bin - 1) * ((g.hi_edge - g.lo_edge) / g.bins) + g.lo_edge END AS lo,
       CASE WHEN g.bin >= g.bins THEN g.hi_edge ELSE g.bin * ((g.hi_edge - g.lo_edge) / g.bins) + g.lo_edge END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.experiment_id = c.experiment_id AND g.metric = c.metric AND g.exp_group = c.exp_group AND g.bin = c.bin
