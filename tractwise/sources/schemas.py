"""Declared schemas of the tables the library reads.

Every table is read with its schema stated here instead of inferred, so a
changed or corrupt file fails loudly at the scan instead of silently changing
column types further down a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROPERTIES = _struct([
    ("id", LongType()),
    ("parcelid", LongType()),
    ("airconditioningtypeid", IntegerType()),
    ("architecturalstyletypeid", IntegerType()),
    ("basementsqft", DoubleType()),
    ("bathroomcnt", DoubleType()),
    ("bedroomcnt", DoubleType()),
    ("buildingclasstypeid", IntegerType()),
    ("buildingqualitytypeid", IntegerType()),
    ("calculatedbathnbr", DoubleType()),
    ("decktypeid", IntegerType()),
    ("finishedfloor1squarefeet", DoubleType()),
    ("calculatedfinishedsquarefeet", DoubleType()),
    ("finishedsquarefeet12", DoubleType()),
    ("finishedsquarefeet13", DoubleType()),
    ("finishedsquarefeet15", DoubleType()),
    ("finishedsquarefeet50", DoubleType()),
    ("finishedsquarefeet6", DoubleType()),
    ("fips", IntegerType()),
    ("fireplacecnt", DoubleType()),
    ("fullbathcnt", DoubleType()),
    ("garagecarcnt", DoubleType()),
    ("garagetotalsqft", DoubleType()),
    ("hashottuborspa", IntegerType()),
    ("heatingorsystemtypeid", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("lotsizesquarefeet", DoubleType()),
    ("poolcnt", DoubleType()),
    ("poolsizesum", DoubleType()),
    ("pooltypeid10", IntegerType()),
    ("pooltypeid2", IntegerType()),
    ("pooltypeid7", IntegerType()),
    ("propertycountylandusecode", StringType()),
    ("propertylandusetypeid", IntegerType()),
    ("propertyzoningdesc", StringType()),
    ("rawcensustractandblock", DoubleType()),
    ("regionidcity", IntegerType()),
    ("regionidcounty", IntegerType()),
    ("regionidneighborhood", IntegerType()),
    ("regionidzip", IntegerType()),
    ("roomcnt", DoubleType()),
    ("storytypeid", IntegerType()),
    ("threequarterbathnbr", DoubleType()),
    ("typeconstructiontypeid", IntegerType()),
    ("unitcnt", DoubleType()),
    ("yardbuildingsqft17", DoubleType()),
    ("yardbuildingsqft26", DoubleType()),
    ("yearbuilt", IntegerType()),
    ("numberofstories", DoubleType()),
    ("fireplaceflag", IntegerType()),
    ("structuretaxvaluedollarcnt", DoubleType()),
    ("taxvaluedollarcnt", DoubleType()),
    ("assessmentyear", IntegerType()),
    ("landtaxvaluedollarcnt", DoubleType()),
    ("taxamount", DoubleType()),
    ("taxdelinquencyflag", StringType()),
    ("taxdelinquencyyear", IntegerType()),
    ("censustractandblock", DoubleType()),
])

PREDICTIONS = _struct([
    ("id", LongType()),
    ("parcelid", LongType()),
    ("logerror", DoubleType()),
    ("transactiondate", DateType()),
    ("recorded_at", TimestampNTZType()),
])

UNIQUE_PROPERTIES = _struct([("parcelid", LongType())])

MALL_CUSTOMERS = _struct([
    ("customer_id", LongType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("annual_income", IntegerType()),
    ("spending_score", IntegerType()),
])

TIPS = _struct([
    ("bill_id", LongType()),
    ("total_bill", DoubleType()),
    ("tip", DoubleType()),
    ("sex", StringType()),
    ("smoker", StringType()),
    ("day", StringType()),
    ("time", StringType()),
    ("size", IntegerType()),
])

# The seven type lookups: table name, code column, description column.
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]

SCHEMAS: dict[str, StructType] = {
    "properties": PROPERTIES,
    "predictions": PREDICTIONS,
    "unique_properties": UNIQUE_PROPERTIES,
    "mall_customers": MALL_CUSTOMERS,
    "tips": TIPS,
}
for _table, _code, _desc in LOOKUPS:
    SCHEMAS[_table] = _struct([(_code, IntegerType()), (_desc, StringType())])

PROPERTY_COLUMNS = [f.name for f in PROPERTIES.fields]

# Property columns the extract leaves out: redundant counts, the two codes that
# are replaced by their descriptions, and region and year columns of no use.
EXTRACT_OMITTED = [
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "rawcensustractandblock",
    "regionidcity",
    "regionidcounty",
    "assessmentyear",
]

EXTRACT_PROPERTY_COLUMNS = [c for c in PROPERTY_COLUMNS if c not in EXTRACT_OMITTED]
LOOKUP_DESCRIPTIONS = [desc for _, _, desc in LOOKUPS]
