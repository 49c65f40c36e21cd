-- The sold parcels with the descriptions of their codes.
SELECT parcel.*,
       (SELECT airconditioningdesc FROM airconditioningtype
        WHERE airconditioningtypeid = parcel.airconditioningtypeid) AS airconditioningdesc,
       (SELECT architecturalstyledesc FROM architecturalstyletype
        WHERE architecturalstyletypeid = parcel.architecturalstyletypeid) AS architecturalstyledesc,
       (SELECT buildingclassdesc FROM buildingclasstype
        WHERE buildingclasstypeid = parcel.buildingclasstypeid) AS buildingclassdesc,
       (SELECT heatingorsystemdesc FROM heatingorsystemtype
        WHERE heatingorsystemtypeid = parcel.heatingorsystemtypeid) AS heatingorsystemdesc,
       (SELECT propertylandusedesc FROM propertylandusetype
        WHERE propertylandusetypeid = parcel.propertylandusetypeid) AS propertylandusedesc,
       (SELECT storydesc FROM storytype
        WHERE storytypeid = parcel.storytypeid) AS storydesc,
       (SELECT typeconstructiondesc FROM typeconstructiontype
        WHERE typeconstructiontypeid = parcel.typeconstructiontypeid) AS typeconstructiondesc
FROM ${sold_parcels} parcel
