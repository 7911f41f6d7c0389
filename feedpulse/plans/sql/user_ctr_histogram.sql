-- User CTR histogram of groups 1 and 2 on shared automatic bins, 2022-11-02 to 2022-11-08.
WITH
    units AS (
        SELECT exp_group, user_id,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
        FROM feed_actions
        WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2022-11-02' AND DATE '2022-11-08' AND exp_group IN (1, 2)
        GROUP BY ALL
    ),
    vals_all AS (SELECT 0 AS scope, exp_group, CASE WHEN views = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / views END AS v FROM units),
    vals AS (SELECT * FROM vals_all WHERE v IS NOT NULL),
    stats AS (
        SELECT scope, count(*) AS n, min(v) AS lo_edge, max(v) AS hi_edge,
               quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75
        FROM vals GROUP BY scope
    ),
    layout AS (
        SELECT scope, n, lo_edge, hi_edge,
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
        FROM vals v JOIN layout l ON v.scope = l.scope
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
    counts AS (SELECT scope, exp_group, bin, count(*) AS n FROM binned GROUP BY ALL),
    groups AS (SELECT DISTINCT scope, exp_group FROM vals_all),
    grid AS (
        SELECT g.*, l.lo_edge, l.hi_edge, l.bins, r.bin
        FROM groups g JOIN layout l ON g.scope = l.scope, LATERAL (SELECT range AS bin FROM range(1, l.bins + 1)) r
    )
SELECT g.exp_group, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.bin - 1 >= g.bins THEN g.hi_edge ELSE (g.bin - 1) * ((g.hi_edge - g.lo_edge) / g.bins) + g.lo_edge END AS lo,
       CASE WHEN g.bin >= g.bins THEN g.hi_edge ELSE g.bin * ((g.hi_edge - g.lo_edge) / g.bins) + g.lo_edge END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.scope = c.scope AND g.exp_group = c.exp_group AND g.bin = c.bin
