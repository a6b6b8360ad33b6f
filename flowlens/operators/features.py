"""Feature engineering with MLlib stages, fitted on training rows only.

The featuriser indexes every categorical column by descending training frequency (ties by
value; unseen values and nulls share the last index), one-hot encodes the indexes (the
unseen slot is dropped, so an unseen value is all zeros), appends the blocks to the numeric
columns and divides every slot by its training sample standard deviation without centring.
All stages run in the JVM; the indexer fits all columns in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_columns(categorical: Sequence[str]) -> list[str]:
    return [f"{c}_idx" for c in categorical]


def block_columns(categorical: Sequence[str]) -> list[str]:
    return [f"{c}_vec" for c in categorical]


def indexer(categorical: Sequence[str]) -> StringIndexer:
    return StringIndexer(inputCols=list(categorical), outputCols=index_columns(categorical),
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def encoder(categorical: Sequence[str]) -> OneHotEncoder:
    return OneHotEncoder(inputCols=index_columns(categorical), outputCols=block_columns(categorical),
                         dropLast=True)


def assembler(numeric: Sequence[str], categorical: Sequence[str], output: str = "raw_features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(numeric) + block_columns(categorical), outputCol=output)


def scaler(input_col: str = "raw_features", output: str = "features") -> StandardScaler:
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def featurizer_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    return [indexer(categorical), encoder(categorical), assembler(numeric, categorical), scaler()]


def featurizer(numeric: Sequence[str], categorical: Sequence[str]) -> Pipeline:
    """Unfitted featuriser: index, one-hot, assemble, scale."""
    return Pipeline(stages=featurizer_stages(numeric, categorical))


def fit_featurizer(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> PipelineModel:
    return featurizer(numeric, categorical).fit(train)


def as_array(df: DataFrame, vector_col: str, out: str | None = None) -> DataFrame:
    """Replace (or add) a vector column as ``array<double>``."""
    return df.withColumn(out or vector_col, vector_to_array(F.col(vector_col)))


def drop_estimator(model: PipelineModel) -> PipelineModel:
    """The featuriser part of a fitted pipeline whose last stage is an estimator's model."""
    return PipelineModel(stages=model.stages[:-1])


def numeric_stats(train: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Per numeric column, in one pass: n, mean, sample stddev, min, max and zero count."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(numeric):
        aggs += [F.avg(c).alias(f"__mean_{i}"), F.stddev_samp(c).alias(f"__sd_{i}"),
                 F.min(c).alias(f"__min_{i}"), F.max(c).alias(f"__max_{i}"),
                 F.count(F.when(F.col(c) == 0, 1)).alias(f"__zero_{i}")]
    wide = train.agg(*aggs)
    parts = ", ".join(f"'{c}', __mean_{i}, __sd_{i}, __min_{i}, __max_{i}, __zero_{i}" for i, c in enumerate(numeric))
    return wide.selectExpr(
        f"stack({len(numeric)}, {parts}) AS (column_name, mean, stddev, min_value, max_value, n_zero)",
        "__n AS n").select("column_name", "n", "mean", "stddev", "min_value", "max_value",
                           F.col("n_zero").cast("bigint").alias("n_zero"))
