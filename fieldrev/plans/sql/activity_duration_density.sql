-- Gaussian kernel density of elapsed duration on 200 points (Scott bandwidth).
WITH x AS (SELECT oa_duration_days AS x FROM ({operating_time_report})),
s AS (SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, stddev_samp(x) AS sd FROM x),
g AS (SELECT CAST(k AS INTEGER) AS point, lo + k * ((hi - lo) / 199) AS gx, n, sd * pow(n, -0.2) AS h FROM s, range(200) t(k))
SELECT g.point, g.gx AS x,
       SUM(exp(-pow(g.gx - x.x, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, x
GROUP BY g.point, g.gx, g.n, g.h
