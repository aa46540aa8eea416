"""Table names, schemas and the Parquet scan of the listing, feed and CRM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.sources.store import TableStore

LISTING_TABLE = "listing_docs"
FEED_ROWS = "feed_rows"
FEED_FILES = "feed_files"
SYNC_RUNS = "sync_runs"
CRM_CONTACTS = "crm_contacts"
CRM_NEIGHBORHOODS = "crm_neighborhoods"
CRM_LINKS = "crm_contact_neighborhoods"
CRM_TIMELINE = "crm_timeline"
CRM_TASKS = "crm_tasks"
CRM_REQUESTS = "crm_requests"
CRM_JOURNAL = "crm_journal"

# The fourteen promoted listing columns, each paired with the payload key it mirrors.
PROMOTED_COLUMNS = [
    ("listingid", "ListingID"),
    ("listingkey", "ListingKey"),
    ("listprice", "ListPrice"),
    ("streetname", "StreetName"),
    ("city", "City"),
    ("stateorprovince", "StateOrProvince"),
    ("postalcode", "PostalCode"),
    ("bedroomstotal", "BedroomsTotal"),
    ("bathroomstotalinteger", "BathroomsTotalInteger"),
    ("livingarea", "LivingArea"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
    ("listingstatus", "ListingStatus"),
    ("modificationtimestamp", "ModificationTimestamp"),
]
PROMOTED = [c for c, _ in PROMOTED_COLUMNS]

TEXT_MAP = T.MapType(T.StringType(), T.StringType())

LISTING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("listing_key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PROMOTED]
    + [
        T.StructField("data", TEXT_MAP),
        T.StructField("raw", TEXT_MAP),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
LISTING_COLUMNS = LISTING_SCHEMA.fieldNames()

# The eighteen text columns of a feed line, in header order.
FEED_COLUMNS = [
    "list_no", "list_price", "street_number", "street_name", "town_num", "city", "state",
    "zip_code", "no_bedrooms", "no_full_baths", "square_feet", "status", "list_agent",
    "list_agent_name", "remarks", "latitude", "longitude", "property_type",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table: ``{root}/{name}.parquet``, or its newest version when ``root`` is a table store."""
    store = TableStore(spark, root)
    return store.read(name) if store.version() else spark.read.parquet(f"{store.root}/{name}.parquet")


def listing_table(spark: SparkSession, root: str) -> DataFrame:
    """The listing table with columns in the canonical order; empty where none was written yet."""
    store = TableStore(spark, root)
    if not store.has(LISTING_TABLE) and (store.version() or not store.exists(f"{LISTING_TABLE}.parquet")):
        return spark.createDataFrame([], LISTING_SCHEMA)
    return read_table(spark, root, LISTING_TABLE).select(*LISTING_COLUMNS)


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path for a file stream over a table: its folder, or a one-file glob when it is a single file.

    The streaming file source needs a folder or a glob; a table stored as one
    Parquet file is matched by a pattern that names exactly that file.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"
