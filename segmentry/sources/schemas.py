"""Source table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from segmentry.functions.columns import SchemaError, quote_identifiers

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, DATE = StringType(), DateType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ROLL = "properties_2017"
TRANSACTIONS = "predictions_2017"
LAND_USES = "propertylandusetype"
SHOPPERS = "shoppers"
SHOPPER_CSV_LINES = "shopper_csv_lines"
FLOWERS = "flowers"

# Maps each lookup table to its (code column, description column).
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

SCHEMAS = {
    ROLL: _schema(
        id=BIGINT,
        parcelid=BIGINT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        bedroomcnt=DOUBLE,
        bathroomcnt=DOUBLE,
        calculatedfinishedsquarefeet=DOUBLE,
        lotsizesquarefeet=DOUBLE,
        taxvaluedollarcnt=DOUBLE,
        fips=DOUBLE,
        regionidzip=DOUBLE,
        unitcnt=DOUBLE,
        yearbuilt=DOUBLE,
        censustractandblock=DOUBLE,
        finishedsquarefeet12=DOUBLE,
        buildingqualitytypeid=DOUBLE,
        propertyzoningdesc=STRING,
        propertylandusetypeid=BIGINT,
        airconditioningtypeid=BIGINT,
        architecturalstyletypeid=BIGINT,
        buildingclasstypeid=BIGINT,
        heatingorsystemtypeid=BIGINT,
        storytypeid=BIGINT,
        typeconstructiontypeid=BIGINT,
    ),
    TRANSACTIONS: _schema(parcelid=BIGINT, logerror=DOUBLE, transactiondate=DATE),
    **{
        name: _schema(**{code: BIGINT, desc: STRING})
        for name, (code, desc) in LOOKUPS.items()
    },
    SHOPPERS: _schema(
        customer_id=BIGINT,
        gender=STRING,
        age=INT,
        annual_income=INT,
        spending_score=INT,
    ),
    SHOPPER_CSV_LINES: _schema(line_id=BIGINT, file_name=STRING, raw_line=STRING),
    FLOWERS: _schema(
        flower_id=BIGINT,
        sepal_length=DOUBLE,
        sepal_width=DOUBLE,
        petal_length=DOUBLE,
        petal_width=DOUBLE,
        species=STRING,
    ),
}


def declared_schema(name: str) -> StructType:
    """Return the declared schema of a source table."""
    if name not in SCHEMAS:
        raise ValueError(
            f"Unknown table {name!r}; the source tables are {sorted(SCHEMAS)}"
        )
    return SCHEMAS[name]


def check_schema(df: DataFrame, schema: StructType, label: str) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    actual = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        if field.name not in actual:
            errors.append(f"column {field.name} is absent")
        elif actual[field.name] != expected:
            errors.append(
                f"column {field.name} is {actual[field.name]} instead of {expected}"
            )
    if errors:
        raise SchemaError(
            f"{label} does not match its declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Validate ``df`` against a schema and select only the declared columns, in schema order."""
    check_schema(df, schema, label)
    return (
        df
        if df.columns == schema.names
        else df.select(*quote_identifiers(schema.names))
    )
