"""Pipeline stages and helpers for building fitted models.

Every model is a pipeline of built-in Spark ML stages, so it can score inside the JVM and is saved
in a format that any Spark installation can load.
"""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import (
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
    generate_unique_id,
)

PREDICTION = "prediction"
VECTOR = "features"
SEED = 42


@dataclass(frozen=True)
class Regressor:
    """Fitted stages that add a `prediction` column, along with their feature importances.

    The optional `bulk_scorer` produces identical predictions more efficiently on large inputs.
    """

    stages: tuple[Transformer, ...]
    importances: Mapping[str, float]
    bulk_scorer: Callable[[DataFrame], DataFrame] | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        return (
            self.bulk_scorer(df) if self.bulk_scorer else apply_stages(self.stages, df)
        )


def apply_stages(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    return PipelineModel(list(stages)).transform(df)


def number_sql(value: float) -> str:
    """Format `value` as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def sql_stage(
    column_exprs: Mapping[str, str], drop: Sequence[str] = ()
) -> SQLTransformer:
    """Build a stage that adds columns from SQL expressions and drops helper columns."""
    star_expr = f"* EXCEPT ({', '.join(drop)})" if drop else "*"
    aliased_exprs = (
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return SQLTransformer(
        statement=f"SELECT {', '.join([star_expr, *aliased_exprs])} FROM __THIS__"
    )


def vector_stages(expressions: Sequence[str]) -> tuple[Transformer, ...]:
    """Build stages that assemble SQL expressions into a feature vector for Spark ML estimators."""
    input_exprs = {
        f"_part{index}": expression for index, expression in enumerate(expressions)
    }
    assembler = VectorAssembler(inputCols=list(input_exprs), outputCol=VECTOR)
    return sql_stage(input_exprs), assembler, sql_stage({}, drop=list(input_exprs))


def model_metadata(
    spark: SparkSession,
    model_cls: type[Transformer],
    params: Mapping[str, object],
    **sizes: int,
) -> str:
    """Build the metadata JSON that Spark ML saves with a model of the given class."""
    metadata = {
        "class": f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"{model_cls.__name__}_{generate_unique_id()}",
        "paramMap": dict(params),
        "defaultParamMap": {},
    }
    return json.dumps(metadata | sizes)


def build_spark_ml_model(
    spark: SparkSession,
    model_cls: type[Transformer],
    metadata: str,
    tables: Mapping[str, DataFrame],
) -> Transformer:
    """Build a Spark ML model from externally fitted parameters.

    The only public API for this is `load`, so the model is first written in Spark ML's format.
    """
    with scratch_scope(spark):
        model_dir = create_scratch_folder(spark)
        create_small_dataframe(spark, [(metadata,)], "value string").write.text(
            (model_dir / "metadata").path
        )
        for name, df in tables.items():
            df.write.parquet((model_dir / name).path)
        return model_cls.load(model_dir.path)
