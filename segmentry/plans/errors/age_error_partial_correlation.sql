-- The correlation of age and error with floor area controlled for, with its test.
WITH homes AS (
    SELECT 2017 - yearbuilt AS age, calculatedfinishedsquarefeet AS area, logerror
    FROM ${parcel_errors}
    WHERE age + area + logerror IS NOT NULL
), correlated AS (
    SELECT count(*) AS n_parcels,
           if(n_parcels < 4, NULL, nullif(corr(age, logerror), 'NaN')) AS r_age_error,
           if(n_parcels < 4, NULL, nullif(corr(age, area), 'NaN')) AS r_age_area,
           if(n_parcels < 4, NULL, nullif(corr(area, logerror), 'NaN')) AS r_area_error
    FROM homes
), controlled AS (
    SELECT *, (r_age_error - r_age_area * r_area_error)
               / nullif(sqrt((1 - r_age_area ** 2) * (1 - r_area_error ** 2)), 0) AS partial_r,
           1 AS df1, n_parcels - 3 AS df2,
           partial_r ** 2 * df2 / nullif(greatest(1 - partial_r ** 2, 0), 0) AS f_stat
    FROM correlated
)
SELECT * EXCLUDE (df1, df2, f_stat), p_value < 0.05 AS reject
FROM (SELECT *, if(abs(partial_r) >= 1, 0, ${f_tail}) AS p_value FROM controlled)
