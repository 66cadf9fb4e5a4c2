"""Declared schemas of the raw sources and a reader that binds them by name.

Every report selects named columns from its sources before joining, so a new
source column never changes a report. Reading goes through ``read_table``,
which narrows the scan to the requested columns (they reach the Parquet
``ReadSchema``) and checks the declared types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()

# Declared columns and types of the subscriber and order sources, in source order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "subscriber_instance": [
        ("unified_instance_id", _L),
        ("provisioning_account_id", _L),
        ("instance_name", _S),
        ("sdp_instance_id", _S),
        ("peoplesoft_instance_id", _S),
        ("activation_dttm", _TS),
        ("disconnect_dttm", _TS),
    ],
    "subscriber_site": [
        ("unified_instance_id", _L),
        ("site_folder_name", _S),
        ("site_folder_id", _L),
        ("site_id", _L),
        ("site_name", _S),
        ("site_type", _S),
        ("aircraft_tail_number", _S),
    ],
    "subscriber_account": [
        ("provisioning_account_id", _L),
        ("customer_cle_id", _S),
        ("customer_cle_name", _S),
        ("customer_account_id", _S),
    ],
    "site_master": [
        ("cmd_site_id", _L),
        ("account_number", _S),
    ],
    "product_version": [
        ("unified_instance_id", _L),
        ("component_id", _L),
        ("component_name", _S),
        ("subscription_plan_name", _S),
        ("subscription_end_date", _D),
        ("recommitment_start_date", _D),
        ("recommitment_end_date", _D),
        ("related_from_dttm", _TS),
        ("related_to_dttm", _TS),
        ("is_current_record", _B),
    ],
    "identity_version": [
        ("unified_instance_id", _L),
        ("component_id", _L),
        ("network_identity", _S),
        ("msisdn_usage", _S),
        ("related_from_dttm", _TS),
        ("related_to_dttm", _TS),
        ("is_current_record", _B),
    ],
    "device_version": [
        ("unified_instance_id", _L),
        ("component_id", _L),
        ("nsd_type", _S),
        ("related_from_dttm", _TS),
        ("related_to_dttm", _TS),
        ("is_current_record", _B),
    ],
    "terminal_version": [
        ("unified_instance_id", _L),
        ("terminal_provisioning_key", _S),
        ("gx_terminal_did", _S),
        ("terminal_network", _S),
        ("related_from_dttm", _TS),
        ("related_to_dttm", _TS),
        ("is_current_record", _B),
    ],
    "service_orders": [
        ("product_instance_id", _S),
        ("sigma_order_number", _L),
        ("order_type", _S),
        ("order_subtype", _S),
        ("order_date", _TS),
    ],
    "offering_instance": [
        ("product_instance_id", _S),
        ("product_offering_id", _S),
        ("secondary_flag", _B),
    ],
    "package_customer": [
        ("product_instance_id", _S),
        ("customer_division", _S),
        ("customer_folder", _S),
    ],
    "package_site": [
        ("product_instance_id", _S),
        ("product_specification_id", _S),
        ("remote_site_id", _S),
    ],
    "package_sim": [
        ("product_instance_id", _S),
        ("product_specification_id", _S),
    ],
    "package_product": [
        ("product_instance_id", _S),
        ("product_specification_id", _S),
        ("minimum_subscription_period", _L),
    ],
}

SUBSCRIBER_TABLES = (
    "subscriber_instance",
    "subscriber_site",
    "subscriber_account",
    "site_master",
    "product_version",
    "identity_version",
    "device_version",
    "terminal_version",
)
ORDER_TABLES = ("service_orders", "offering_instance", "package_customer", "package_site")
# The tables behind the two reports. Those of SIM cards and terms serve variants and term checks only.
ALL_TABLES = ORDER_TABLES + SUBSCRIBER_TABLES

# Join key of each looked-up table; a row whose key is NULL can never match.
LOOKUP_KEYS: dict[str, str] = {
    "subscriber_site": "unified_instance_id",
    "product_version": "unified_instance_id",
    "identity_version": "unified_instance_id",
    "device_version": "unified_instance_id",
    "terminal_version": "unified_instance_id",
    "subscriber_account": "provisioning_account_id",
    "site_master": "cmd_site_id",
    "offering_instance": "product_instance_id",
    "package_customer": "product_instance_id",
    "package_site": "product_instance_id",
}

HISTORY_TABLES = {
    "product": "product_version",
    "identity": "identity_version",
    "device": "device_version",
    "terminal": "terminal_version",
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in an unreadable type."""


def declared_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, T.TimestampNTZType) and isinstance(actual, timestamps):
        return True
    integers = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(actual, integers):
        return True
    return False


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
    file_schema: T.StructType | None = None,
) -> DataFrame:
    """Read one source by name, keeping only ``columns`` (default: all declared ones).

    Columns are bound by name and cast to the declared type; a missing column or an
    unreadable type raises ``SchemaMismatch``. Extra source columns are ignored.
    ``file_schema`` is the files' own schema when already known, which spares
    reading the footers again.
    """
    declared = dict(SCHEMAS[name])
    wanted = list(columns) if columns is not None else list(declared)
    reader = spark.read if file_schema is None else spark.read.schema(file_schema)
    raw = reader.parquet(table_path(root, name))
    actual = {f.name: f.dataType for f in raw.schema.fields}
    out = []
    for col in wanted:
        if col not in actual:
            raise SchemaMismatch(f"{name}: missing column {col}")
        if not _readable_as(actual[col], declared[col]):
            raise SchemaMismatch(f"{name}.{col}: {actual[col].simpleString()} is not {declared[col].simpleString()}")
        c = raw[col]
        out.append(c if actual[col] == declared[col] else c.cast(declared[col]).alias(col))
    return raw.select(*out)


class Sources(Mapping):
    """The raw sources of one snapshot, read lazily from ``root`` by table name.

    ``overrides`` replaces individual tables with given DataFrames, which is how
    incremental and streaming jobs feed an earlier or partial state to the reports.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._file_schemas: dict[str, T.StructType] = {}
        self._wanted: dict[str, list] = {}
        self._rows: dict[tuple[str, ...], int] = {}

    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        for column, values in self._wanted.items():
            if column in dict(SCHEMAS[name]):
                df = df.where(F.col(column).isin(values))
        return df

    def _read(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        # Every call makes a fresh relation (so self-joins stay unambiguous); the
        # files' schema is inferred once per table.
        if name not in self._file_schemas:
            self._file_schemas[name] = self.spark.read.parquet(table_path(self.root, name)).schema
        columns = list(columns or dict(SCHEMAS[name]))
        keys = [c for c in self._wanted if c in dict(SCHEMAS[name]) and c not in columns]
        return self._kept(read_table(self.spark, self.root, name, [*columns, *keys], self._file_schemas[name]), name).select(*columns)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._kept(self._overrides[name], name)
        if name not in SCHEMAS:
            raise KeyError(name)
        if self.root is None:
            raise KeyError(f"{name}: no root and no override")
        return self._read(name)

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)

    def cols(self, name: str, *columns: str) -> DataFrame:
        """The named columns of one source (pruned at the scan when read from files)."""
        if name in self._overrides:
            return self[name].select(*columns)
        return self._read(name, columns)

    def rows(self, *names: str) -> int:
        """How many rows these tables have together (read from the files' footers where they are whole), counted once."""
        if names not in self._rows:
            self._rows[names] = reduce(DataFrame.unionByName, [self[n].select(F.lit(1).alias("one")) for n in names]).count()
        return self._rows[names]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._overrides)
        merged.update(tables)
        out = Sources(self.spark, self.root, merged)
        out._file_schemas = dict(self._file_schemas)
        out._wanted = dict(self._wanted)
        return out

    def only(self, column: str, values: list) -> "Sources":
        """The same sources, where each table with this column keeps the rows that have one of a few values there.

        The values are literals, so the scans skip the row groups that hold none of them.
        """
        out = self.with_tables()
        out._wanted[column] = list(values)
        return out
