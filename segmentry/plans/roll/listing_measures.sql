-- The five property measures in long form, missing values included.
SELECT column_name, x
FROM ${listings}
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt
))
