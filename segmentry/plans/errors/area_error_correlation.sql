-- The correlation of floor area and error, with its test.
WITH correlated AS (
    SELECT regr_count(logerror, calculatedfinishedsquarefeet)::BIGINT AS n_pairs,
           if(n_pairs < 3, NULL, nullif(corr(logerror, calculatedfinishedsquarefeet), 'NaN')) AS r,
           r * sqrt((n_pairs - 2) / nullif(greatest(1 - r * r, 0), 0)) AS t_stat,
           t_stat ** 2 AS f_stat, 1 AS df1, n_pairs - 2 AS df2
    FROM ${parcel_errors}
)
SELECT *, p_value < 0.05 AS reject
FROM (SELECT n_pairs, r, t_stat, if(abs(r) >= 1, 0, ${f_tail}) AS p_value FROM correlated)
