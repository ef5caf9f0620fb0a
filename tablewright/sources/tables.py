"""Source tables and their declared schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.functions.columns import col
from tablewright.sources.bucketed import (
    estimate_bucket_count,
    read_bucketed,
    write_bucketed,
)
from tablewright.sources.database import Database
from tablewright.sources.files import HadoopFolder, read_parquet_column_names

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
UNIQUE_PROPERTIES = "unique_properties"
CUSTOMERS = "mall_customers"
FLOWERS = "iris_flowers"

PARCEL_KEY = "parcelid"
CUSTOMER_KEY = "customer_id"
FLOWER_KEY = "flower_id"

# Property lookup tables: table name -> (code column, description column).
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
    PROPERTIES: """
        parcelid bigint, id bigint,
        airconditioningtypeid bigint, architecturalstyletypeid bigint, buildingclasstypeid bigint,
        heatingorsystemtypeid bigint, propertylandusetypeid bigint, storytypeid bigint,
        typeconstructiontypeid bigint,
        latitude double, longitude double, fips double,
        regionidcounty double, regionidcity double, regionidzip double, regionidneighborhood double,
        rawcensustractandblock double, censustractandblock double,
        bedroomcnt double, bathroomcnt double, calculatedbathnbr double, fullbathcnt double,
        roomcnt double, unitcnt double,
        calculatedfinishedsquarefeet double, finishedsquarefeet12 double, lotsizesquarefeet double,
        buildingqualitytypeid double, yearbuilt double,
        structuretaxvaluedollarcnt double, landtaxvaluedollarcnt double, taxvaluedollarcnt double,
        taxamount double, assessmentyear double,
        propertycountylandusecode string, propertyzoningdesc string,
        basementsqft double, fireplacecnt double, garagecarcnt double, garagetotalsqft double,
        numberofstories double, poolcnt double,
        taxdelinquencyflag string, taxdelinquencyyear double
    """,
    SALES: "parcelid bigint, logerror double, transactiondate string",
    UNIQUE_PROPERTIES: "parcelid bigint",
    CUSTOMERS: "customer_id bigint, gender string, age bigint, annual_income bigint, spending_score bigint",
    FLOWERS: "flower_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double",
    **{
        name: f"{code} bigint, {description} string"
        for name, (code, description) in LOOKUPS.items()
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Missing columns raise an error instead of being read as null."""
    if (bucketed_df := read_bucketed(spark, f"{data_dir}/{name}.parquet")) is not None:
        return bucketed_df.to(StructType.fromDDL(SCHEMAS[name]))
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    file_columns = {
        column.lower() for column in read_parquet_column_names(df) or df.columns
    }
    if missing_columns := [
        column for column in df.columns if column not in file_columns
    ]:
        raise ValueError(
            f"{data_dir}/{name}.parquet lacks these columns: {', '.join(missing_columns)}"
        )
    return df


def read_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the property lookup tables, keyed by code column name."""
    return {
        code: read_table(spark, data_dir, name) for name, (code, _) in LOOKUPS.items()
    }


def bucket_property_tables(
    spark: SparkSession, data_dir: str, output_dir: str, buckets: int | None = None
) -> None:
    """Copy the property tables to ``output_dir``, bucketing ``PROPERTIES`` and ``UNIQUE_PROPERTIES`` by parcel.

    Both are shuffled once here, so later joins shuffle only the sales table. Sales are not bucketed: they are skewed
    (one parcel may account for a third of the rows), and new files can be appended to an unbucketed folder.
    """
    buckets = buckets or estimate_bucket_count(read_table(spark, data_dir, PROPERTIES))
    for name in (PROPERTIES, UNIQUE_PROPERTIES):
        write_bucketed(
            read_table(spark, data_dir, name),
            f"{output_dir}/{name}.parquet",
            PARCEL_KEY,
            buckets,
        )
    for name in (SALES, *LOOKUPS):
        read_table(spark, data_dir, name).write.parquet(f"{output_dir}/{name}.parquet")


def extract_table(
    spark: SparkSession,
    database: Database,
    data_dir: str,
    name: str,
    source_table: str | None = None,
) -> None:
    """Extract a source table from a database to ``data_dir``, cast to its declared schema.

    Jobs scan their tables repeatedly, which files handle better than a database. The target must not already exist.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    source_df = database.read_table(
        spark, source_table or name, split_column=schema.names[0]
    )
    typed_df = source_df.select(
        [col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
    typed_df.write.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table as a Parquet file stream. If the table already exists, validate its schema first."""
    if f"{name}.parquet" in HadoopFolder(spark, data_dir).names():
        read_table(spark, data_dir, name)
    # Use a glob so that the path can match either a single file or a folder of files.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
