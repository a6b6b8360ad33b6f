"""Table access and the layout of the connection feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the connection feed that describe the delivery, not the connection.
DELIVERY_COLUMNS = ("record_id", "sensor_id", "start_ts", "ingest_ts", "src_addr", "dst_addr")
LABEL_COLUMN = "label"
KEY_COLUMN = "record_id"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class FeatureLayout:
    """Numeric and categorical feature columns, each in table order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


def feature_layout(df: DataFrame) -> FeatureLayout:
    """Derive the feature columns from a connection table's schema.

    Every column that is not a delivery column or the label is a feature: doubles are
    numeric and strings categorical, both kept in table order.
    """
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name in DELIVERY_COLUMNS or field.name == LABEL_COLUMN:
            continue
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType)):
            numeric.append(field.name)
        elif isinstance(field.dataType, T.StringType):
            categorical.append(field.name)
    return FeatureLayout(tuple(numeric), tuple(categorical))
