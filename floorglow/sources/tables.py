"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

SCHEMAS = {
    "measurements": (
        "id_sensor string, date_time timestamp_ntz, id_campaign bigint, vendor string, "
        "mac_address string, rssi int, loaded_at timestamp_ntz"
    ),
    "sensors": (
        "id_sensor string, id_campaign bigint, client string, sensor_name string, company string, "
        "latitude double, longitude double"
    ),
    "extract_lines": "id_campaign bigint, line_no bigint, raw_line string",
    "sensor_days": (
        "id_campaign bigint, id_sensor string, stat_date date, mean_rssi double, device_count bigint, "
        "mean_minutes double"
    ),
    "sensor_positions": "id_campaign bigint, id_sensor string, sensor_name string, x double, y double",
    "campaigns": (
        "id_campaign bigint, client string, units_per_metre double, legend_x1 double, legend_x2 double, "
        "legend_y1 double, legend_y2 double"
    ),
    "outlines": "id_campaign bigint, seq int, x double, y double",
    "areas": "id_campaign bigint, area string, seq int, x double, y double",
    "vendor_blacklist": "client string, vendor string",
    "stored_models": (
        "id_campaign bigint, metric string, fit_date date, in_production boolean, trend string, cov_model string, "
        "sigmasq double, phi double, tausq double, kappa double, bic double, beta array<double>"
    ),
    "device_tags": "id_campaign bigint, mac_address string, device_role string",
}

# Maps each timestamp column of ``measurements`` to the optional date partition column derived from it.
DAY_PARTITIONS = {"date_time": "day", "loaded_at": "load_day"}

_FILE_FORMATS = {"parquet", "orc", "avro", "csv", "json", "xml"}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of a DataFrame from any connector to match the schema of ``table_name``.

    Unparseable numbers and timestamps become null. Longs in a timestamp column are read as epoch milliseconds.
    """
    select_exprs = []
    for target_field in StructType.fromDDL(SCHEMAS[table_name]):
        source_expr = target_field.name
        if (
            target_field.dataType == TimestampNTZType()
            and df.schema[source_expr].dataType == LongType()
        ):
            source_expr = (
                f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * {source_expr}"
            )
        select_exprs.append(
            f"try_cast({source_expr} AS {target_field.dataType.simpleString()}) AS {target_field.name}"
        )
    return df.selectExpr(*select_exprs)


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables, stored as ``<root>/<name>.<file_format>`` and accessed as ``tables["name"]``.

    ``readers`` holds per-table reader settings: a ``format`` or a ``catalog_table``, plus any data source options,
    such as ``path``. ``overrides`` replaces individual tables with the given DataFrames.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    readers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(
        self,
        name: str,
        partition_col: str = "",
        predicate: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema, pruning partitions by ``predicate`` if it has ``partition_col``."""
        df = self.overrides[name] if name in self.overrides else self._load(name)
        return conform_to_schema(
            (
                df.filter(predicate(F.col(partition_col)))
                if partition_col in df.columns
                else df
            ),
            name,
        )

    def _load(self, name: str) -> DataFrame:
        options = dict(self.readers.get(name, self.options))
        source_format = options.pop("format", self.file_format)
        catalog_table = options.pop("catalog_table", None)
        if catalog_table:
            return self.spark.read.options(**options).table(catalog_table)
        # Non-file connectors provide their own schema and location.
        if source_format not in _FILE_FORMATS:
            return self.spark.read.load(format=source_format, **options)
        options.setdefault("path", f"{self.root}/{name}.{source_format}")
        schema = StructType.fromDDL(SCHEMAS[name])
        if source_format == "csv" and str(options.get("header")).lower() == "true":
            # Spark matches CSV fields by position, so reorder the declared schema to match the header.
            header_schema = self.spark.read.load(format=source_format, **options).schema
            schema = StructType(
                [
                    schema[col.name] if col.name in schema.names else col
                    for col in header_schema
                ]
            )
        return self.spark.read.load(format=source_format, schema=schema, **options)
