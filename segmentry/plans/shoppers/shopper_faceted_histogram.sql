-- One histogram per shopper measure on shared automatic bins.
WITH pooled AS (
    SELECT "variable", "value"::DOUBLE AS x FROM ${melt_shoppers} WHERE "value" IS NOT NULL
), axis AS ${automatic_axis}, binned AS (
    SELECT *, (SELECT least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1)::INT FROM axis) AS bin
    FROM pooled
), bins AS (
    SELECT *, unnest(['age', 'annual_income', 'spending_score']) AS "variable"
    FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM axis)
)
SELECT "variable", bin, lo + bin * (hi - lo) / n_bins AS lower_edge,
       lo + (bin + 1) * (hi - lo) / n_bins AS upper_edge, count(x) AS n_rows
FROM bins LEFT JOIN binned USING ("variable", bin)
GROUP BY ALL
