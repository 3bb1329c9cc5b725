-- Histogram of elapsed duration with the automatic Sturges / Freedman-Diaconis width.
WITH x AS (SELECT oa_duration_days AS x FROM ({operating_time_report})),
s AS (
    SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x
), w AS (
    SELECT *, CASE WHEN iqr <= 0 THEN (hi - lo) / (log2(n) + 1.0)
                   ELSE least((hi - lo) / (log2(n) + 1.0), 2.0 * iqr * pow(n, -1.0 / 3.0)) END AS width
    FROM s
), b AS (
    SELECT *, greatest(1, CAST(ceil((hi - lo) / width) AS BIGINT)) AS bins FROM w
), edges AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / bins) AS lower,
           CASE WHEN i = bins - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / bins) END AS upper
    FROM b, range(bins) t(i)
), counts AS (
    SELECT CAST(least(floor((x - lo) / ((hi - lo) / bins)), bins - 1) AS INTEGER) AS bin, COUNT(*) AS c
    FROM x, b GROUP BY 1
)
SELECT e.bin, e.lower, e.upper, CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM edges e LEFT JOIN counts c USING (bin)
