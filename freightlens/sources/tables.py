"""Declared schemas and scans of the input tables.

Every table is checked against its declared columns when it is opened, so a
drifting upstream file fails loudly instead of giving nulls or other types.
Tables live as ``<root>/<name>.parquet``; a catalog table can be used instead by
passing ``source="catalog"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _fields(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


MAILBOX = T.StructType(
    [T.StructField("id", _S), T.StructField("name", _S), T.StructField("type", _S)]
)

SCHEMAS: dict[str, T.StructType] = {
    "message_events": _fields(
        ("conversation_id", _S),
        ("message_id", _S),
        ("subject", _S),
        ("email_text", _S),
        ("sender", _S),
        ("recipients", T.ArrayType(_S)),
        ("time_sent_utc", _TS),
        ("time_received_utc", _TS),
        ("mailboxes", T.ArrayType(MAILBOX)),
        ("classification", _S),
        ("categories", T.ArrayType(_S)),
    ),
    "load_activity": _fields(
        ("activity_id", _L),
        ("load_number", _L),
        ("order_number", _L),
        ("created_at", _TS),
        ("is_deleted", _I),
    ),
    "customer_orders": _fields(("order_id", _L), ("order_number", _L), ("is_deleted", _I)),
    "order_parties": _fields(
        ("order_party_id", _L), ("order_id", _L), ("party_number", _L), ("is_deleted", _I)
    ),
    "reference_numbers": _fields(
        ("reference_number_id", _L),
        ("foreign_id", _L),
        ("entity_id", _I),
        ("value", _S),
        ("is_deleted", _I),
    ),
    "parties": _fields(
        ("party_number", _L),
        ("party_code", _S),
        ("name", _S),
        ("party_type_id", _I),
        ("is_deleted", _I),
    ),
    "party_types": _fields(("party_type_id", _I), ("description", _S)),
    "load_bookings": _fields(
        ("booking_id", _L),
        ("load_number", _L),
        ("carrier_code", _S),
        ("bounced", _B),
        ("is_truckload", _B),
        ("booked_at", _TS),
    ),
    "workers": _fields(
        ("worker_id", _L),
        ("login", _S),
        ("email_address", _S),
        ("branch_code", _S),
        ("job_category", _S),
        ("remote_flag", _S),
        ("location_name", _S),
    ),
    "branches": _fields(("branch_code", _S), ("rollup_name", _S)),
    "work_calendar": _fields(
        ("date", _D), ("month_start", _D), ("workday_flag", _S), ("fiscal_week", _I)
    ),
}

ORDER_TABLES = (
    "load_activity",
    "customer_orders",
    "order_parties",
    "reference_numbers",
    "parties",
    "party_types",
    "load_bookings",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, source: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema.

    ``source="parquet"`` reads ``<root>/<name>.parquet``; ``source="catalog"``
    reads the metastore table ``<root>.<name>`` (``root`` is then a database).
    """
    schema = SCHEMAS.get(name)
    if source == "catalog":
        table = spark.table(f"{root}.{name}")
        if schema is not None:
            check_columns(name, table, schema)
        return table
    found = spark.read.parquet(table_path(root, name))
    if schema is None:
        return found
    check_columns(name, found, schema)
    return found.select(*schema.names)


def check_columns(name: str, found: DataFrame, schema: T.StructType) -> None:
    """Raise an error unless the table has every declared column with its declared type."""
    types = dict(found.dtypes)
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} lacks these columns or has them with another type: {', '.join(wrong)}")


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Names, sizes and times of the files of all tables in a folder, on any file system that Spark reads."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    files, out = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        if f.getPath().getName().endswith(".parquet"):
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


class Tables:
    """Lazy accessor over one folder of input tables: ``Tables(spark, root).message_events``."""

    def __init__(self, spark: SparkSession, root: str, source: str = "parquet"):
        self.spark = spark
        self.root = root
        self.source = source
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name, self.source)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "source"):
            raise AttributeError(name)
        return self[name]

    def stored_order(self, name: str) -> DataFrame:
        """The table with ``_file`` and ``_row`` columns giving each row's stored position."""
        df = self[name]
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def orders(self) -> dict[str, DataFrame]:
        return {n: self[n] for n in ORDER_TABLES}
