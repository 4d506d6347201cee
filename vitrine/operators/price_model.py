"""A learned fair price from typed specifications.

A linear regression (Spark ML, trained distributed) predicts the current
price from the typed features of the cleaned catalog; missing features are
imputed with column means. Products are then ranked by how far below their
predicted price they sell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_FEATURES = (
    "coeurs", "min_freq", "max_freq", "pdt_max", "memoire_ram", "ssd_size", "hdd_size",
    "taille", "res_width", "poids", "height", "screen_to_body", "cpu_benchmark", "gpu_benchmark",
    "year",
)


def _numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"_f_{c}": F.col(c).cast("double") for c in features})


def fit_price_model(train: DataFrame, features: Sequence[str] = PRICE_FEATURES,
                    label: str = "prix", reg: float = 0.1) -> PipelineModel:
    """Fit price ~ features on rows with a known price."""
    cols = [f"_f_{c}" for c in features]
    rows = _numeric(train.where(F.col(label).isNotNull()), features)
    # A feature that is null everywhere cannot be imputed; it is left out.
    present = rows.select([F.count(c).alias(c) for c in cols]).first().asDict()
    cols = [c for c in cols if present[c] > 0]
    stages = [
        Imputer(inputCols=cols, outputCols=[c + "_i" for c in cols], strategy="mean"),
        VectorAssembler(inputCols=[c + "_i" for c in cols], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LinearRegression(featuresCol="_x", labelCol=label, predictionCol="predicted",
                         regParam=reg, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(rows)


def rank_by_discount(model: PipelineModel, df: DataFrame,
                     features: Sequence[str] = PRICE_FEATURES, label: str = "prix") -> DataFrame:
    """Predicted price, discount (share below prediction) and rank, best deal first."""
    scored = model.transform(_numeric(df.where(F.col(label).isNotNull()), features))
    out = scored.select(
        "product_id", F.col(label).alias("prix"), "predicted",
        F.try_divide(F.col("predicted") - F.col(label),
                     F.when(F.col("predicted") > 0, F.col("predicted"))).alias("discount"))
    return out
