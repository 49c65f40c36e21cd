"""Shared constants and business rules for the property, shopper and flower jobs."""

from datetime import date

from segmentry.functions.scalars import Bands
from segmentry.operators.clustering.model import Segmentation

# Column names in the property and transaction tables.
ROW_ID = "id"
PARCEL = "parcelid"
BEDROOMS = "bedroomcnt"
BATHROOMS = "bathroomcnt"
AREA = "calculatedfinishedsquarefeet"
LOT = "lotsizesquarefeet"
VALUE = "taxvaluedollarcnt"
COUNTY_CODE = "fips"
ZIP_CODE = "regionidzip"
UNITS = "unitcnt"
YEAR_BUILT = "yearbuilt"
ZONING = "propertyzoningdesc"
LAND_USE_CODE = "propertylandusetypeid"
LAND_USE = "propertylandusedesc"
ERROR = "logerror"
SALE_DATE = "transactiondate"
COORDINATES = ("latitude", "longitude")
AREA_CODES = (COUNTY_CODE, ZIP_CODE, "censustractandblock")
PROPERTY_MEASURES = (BEDROOMS, BATHROOMS, AREA, LOT, VALUE)

# The sales year covered by the analysis.
STUDY_YEAR = 2017
FIRST_DAY = date(STUDY_YEAR, 1, 1)
LAST_DAY = date(STUDY_YEAR, 12, 31)

# Land-use codes of single-unit homes, and the floor area in square feet that a home must exceed.
SINGLE_UNIT_LAND_USES = (261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
TINY_HOME_AREA = 400

# Redundant or unreliable columns that are dropped during data preparation.
UNUSED_COLUMNS = (
    "censustractandblock",
    "finishedsquarefeet12",
    "buildingqualitytypeid",
    "heatingorsystemtypeid",
    "propertyzoningdesc",
    "heatingorsystemdesc",
    "unitcnt",
)

# Bins for county codes, floor areas and room counts. Binning uses the edges, not the label text.
COUNTIES = Bands(
    edges=(0, 6037, 6059, 6111),
    labels=("Los Angeles County", "Orange County", "Ventura County"),
)
HOME_SIZES = Bands(
    edges=(0, 1800, 4000, 6000, 25000),
    labels=(
        "Small: 0 - 1799sqft",
        "Medium: 1800 - 3999sqft",
        "Large: 4000 - 5999sqft",
        "Extra-Large: 6000 - 25000sqft",
    ),
)
BEDROOM_BINS = Bands(
    edges=(0, 2, 4, 6, 15),
    labels=(
        "Small: 0-2 bedrooms",
        "Medium: 3-4 bedrooms",
        "Large: 5-6 bedrooms",
        "Extra-Large: 7-15 bedrooms",
    ),
)
BATHROOM_BINS = Bands(
    edges=(0, 2, 4, 6, 15),
    labels=(
        "Small: 0-2 bathrooms",
        "Medium: 3-4 bathrooms",
        "Large: 5-6 bathrooms",
        "Extra-Large: 8-15 bathrooms",
    ),
)
# Labels for the lot size quartiles within a county.
LOT_QUARTILE_LABELS = ("Small", "Medium", "Large", "Extra-Large")

# The number of bins in each standard property histogram.
HISTOGRAM_BINS = {BEDROOMS: 10, AREA: 100, ERROR: 100, VALUE: 100}

# Column names in the shopper and flower tables.
CUSTOMER = "customer_id"
GENDER, FEMALE = "gender", "Female"
SHOPPER_MEASURES = ("age", "annual_income", "spending_score")
FLOWER = "flower_id"
SPECIES = "species"
FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# The two feature sets on which flowers are clustered.
TWO_FLOWER_FEATURES = ("petal_width", "sepal_width")
THREE_FLOWER_FEATURES = ("petal_width", "petal_length", "sepal_width")

# The default number of clusters, and the candidate k values for the elbow curve and k sweep.
N_CLUSTERS = 3
ELBOW_KS = range(2, 12)
SWEEP_KS = range(2, 6)

# Default shopper segmentation, used until a fitted model replaces it.
BASELINE_SEGMENTATION = Segmentation(
    features=list(SHOPPER_MEASURES),
    centres=[[25.0, 40.0, 75.0], [45.0, 90.0, 50.0], [60.0, 40.0, 25.0]],
)
