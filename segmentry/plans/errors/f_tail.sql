-- The upper tail of the F distribution at the enclosing query's f_stat, df1 and df2, by numerical
-- integration of the beta density. A two-sided t tail is the case df1 = 1 with f_stat = t².
WITH shape AS (
    SELECT df2 / 2 AS a, df1 / 2 AS b,
           df2 / (df2 + df1 * f_stat) AS x, df1 * f_stat / (df2 + df1 * f_stat) AS y
    WHERE df1 > 0 AND df2 > 0 AND f_stat IS NOT NULL
), nodes AS (
    SELECT *, unnest(range(-6000, 1200)) / 100 AS w FROM shape
), integral AS (
    SELECT sum(exp(
        a * ln(x) - ln(a) + lgamma(a + b) - lgamma(a) - lgamma(b) + w - exp(w)
        + (b - 1) * ln(y + 2 * x / (1 + 1 / tanh(exp(w) / a / 2)))
    )) / 100 AS p
    FROM nodes
)
SELECT if(p < 1e-300, 0, p) FROM integral
