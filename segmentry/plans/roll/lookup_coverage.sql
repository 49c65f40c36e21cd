-- How well each lookup covers the codes on the roll.
WITH pairs(lookup_name, id, used, listed) AS (
    SELECT 'airconditioningtype', p.id, p.airconditioningtypeid, l.airconditioningtypeid
    FROM properties_2017 p FULL JOIN airconditioningtype l USING (airconditioningtypeid)
    UNION ALL
    SELECT 'architecturalstyletype', p.id, p.architecturalstyletypeid, l.architecturalstyletypeid
    FROM properties_2017 p FULL JOIN architecturalstyletype l USING (architecturalstyletypeid)
    UNION ALL
    SELECT 'buildingclasstype', p.id, p.buildingclasstypeid, l.buildingclasstypeid
    FROM properties_2017 p FULL JOIN buildingclasstype l USING (buildingclasstypeid)
    UNION ALL
    SELECT 'heatingorsystemtype', p.id, p.heatingorsystemtypeid, l.heatingorsystemtypeid
    FROM properties_2017 p FULL JOIN heatingorsystemtype l USING (heatingorsystemtypeid)
    UNION ALL
    SELECT 'propertylandusetype', p.id, p.propertylandusetypeid, l.propertylandusetypeid
    FROM properties_2017 p FULL JOIN propertylandusetype l USING (propertylandusetypeid)
    UNION ALL
    SELECT 'storytype', p.id, p.storytypeid, l.storytypeid
    FROM properties_2017 p FULL JOIN storytype l USING (storytypeid)
    UNION ALL
    SELECT 'typeconstructiontype', p.id, p.typeconstructiontypeid, l.typeconstructiontypeid
    FROM properties_2017 p FULL JOIN typeconstructiontype l USING (typeconstructiontypeid)
)
SELECT lookup_name,
       count(id) FILTER (used IS NULL) AS n_null_code,
       count(used) FILTER (listed IS NOT NULL) AS n_matched,
       count(used) FILTER (listed IS NULL) AS n_unlisted,
       count(DISTINCT used) FILTER (listed IS NULL) AS n_unlisted_codes,
       count(listed) FILTER (id IS NULL) AS n_unused_codes
FROM pairs
GROUP BY lookup_name
