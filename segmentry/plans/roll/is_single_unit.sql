-- Whether the enclosing query's row is a single-unit home.
propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
AND bedroomcnt > 0 AND bathroomcnt > 0 AND calculatedfinishedsquarefeet > 400
AND coalesce(unitcnt, 1) <= 1
