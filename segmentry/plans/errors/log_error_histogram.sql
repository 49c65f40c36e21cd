-- The histogram of the positive errors on a log axis.
WITH errors AS ${sales}, pooled AS (
    SELECT log10(logerror) AS x FROM errors WHERE logerror > 0
), axis AS ${automatic_axis}, binned AS (
    SELECT x, (SELECT least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1)::INT FROM axis) AS bin
    FROM pooled
)
SELECT bin, 10 ** (lo + bin * (hi - lo) / n_bins) AS lower_edge,
       10 ** (lo + (bin + 1) * (hi - lo) / n_bins) AS upper_edge, count(x) AS n_rows,
       (SELECT count(*) FROM errors WHERE logerror <= 0) AS n_nonpositive,
       (SELECT count(*) FROM errors WHERE logerror IS NULL) AS n_missing
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM axis) LEFT JOIN binned USING (bin)
GROUP BY bin, lo, hi, n_bins
