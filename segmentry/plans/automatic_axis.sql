-- The extremes and the automatic number of bins for x in the enclosing query's table "pooled".
WITH spread AS (
    SELECT count(x) AS n, min(x) AS least_x, max(x) AS most_x,
           (most_x - least_x) / (log2(nullif(n, 0)) + 1) AS sturges,
           2 * nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) / cbrt(n) AS robust,
           if(least_x = most_x, 0.5, 0) AS pad
    FROM pooled
)
SELECT least_x - pad AS lo, most_x + pad AS hi,
       if(pad > 0, 1, ceil((hi - lo) / least(sturges, robust)))::INT AS n_bins
FROM spread
WHERE n > 0
