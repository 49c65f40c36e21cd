-- The floor area band of the enclosing query's row.
CASE WHEN calculatedfinishedsquarefeet <= 0 THEN NULL
     WHEN calculatedfinishedsquarefeet <= 1800 THEN 'Small: 0 - 1799sqft'
     WHEN calculatedfinishedsquarefeet <= 4000 THEN 'Medium: 1800 - 3999sqft'
     WHEN calculatedfinishedsquarefeet <= 6000 THEN 'Large: 4000 - 5999sqft'
     WHEN calculatedfinishedsquarefeet <= 25000 THEN 'Extra-Large: 6000 - 25000sqft' END
