"""Train and apply models on the context and feature tables.

Rows flagged `is_holdout` are scored but excluded from training, so they measure performance on
unseen datasets. Training scans its input multiple times, so pass a materialized table.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hold out about a quarter of the datasets, including all their fields.
HOLDOUT = "right(dataset_id, 1) IN ('0', '1', '2', '3')"

# No feature depends on report layouts, so a dataset can be scored before they are parsed.
_FIELD_FEATURES = [
    "object_type = 'measure'",
    "object_type = 'calculated_column'",
    "data_type = 'Int64'",
    "data_type = 'String'",
    "data_type = 'Double'",
    "data_type = 'DateTime'",
    "is_hidden",
    "has_dax",
    "table_is_isolated",
    "log1p(table_measure_count)",
    "log1p(table_column_count)",
    "log1p(table_relationship_count)",
    "log1p(dataset_total_tables)",
    "least(dataset_relationship_health, 1)",
    "used_by_measures > 0",
    "used_by_relationships > 0",
    "used_by_dependencies > 0",
    "used_by_dependencies > 0 AND object_type = 'measure'",
    "log1p(used_by_dependencies)",
    "usage_score",
]
_DATASET_FEATURES = [
    "if(total_tables = 0, 0, connected_tables / total_tables)",
    "if(total_tables = 0, connected_tables, 0)",
    "total_tables = 0",
    "total_columns = 0",
    "report_count = 0",
    "log1p(total_tables)",
    "log1p(total_columns)",
    "log1p(total_measures)",
    "log1p(least(report_count, 20))",
    "least(total_relationships / greatest(total_columns, 1), 1)",
    "least(total_measures / greatest(total_columns, 1), 1)",
    "least(report_count / greatest(total_columns, 1), 0.2)",
]


def _fit_linear(
    estimator: Estimator, df: DataFrame, feature_exprs: list[str], label_col: str
) -> Column | None:
    """Fit on the training rows and return the linear predictor, or None if labels do not vary."""
    features = {
        f"x{i}": f"coalesce(double({sql}), 0)" for i, sql in enumerate(feature_exprs)
    }
    training = df.filter("NOT is_holdout").selectExpr(
        f"double({label_col}) AS label",
        *[f"{sql} AS {name}" for name, sql in features.items()],
    )
    if not training.selectExpr("min(label) < max(label)").first()[0]:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(training))
    terms = zip(
        [model.intercept, *model.coefficients.toArray()], ["1", *features.values()]
    )
    return F.expr(" + ".join(f"{weight:.17e} * {sql}" for weight, sql in terms))


def _training_mean(df: DataFrame, label_col: str, default: float) -> Column:
    mean = (
        df.filter("NOT is_holdout").selectExpr(f"avg(double({label_col}))").first()[0]
    )
    return F.lit(default if mean is None else mean)


def predict_unused_fields(features: DataFrame, holdout: str = HOLDOUT) -> DataFrame:
    """Predict the probability that each column or measure is unused with logistic regression."""
    df = features.selectExpr(
        "*", f"{holdout} AS is_holdout", "NOT is_used AS is_unused"
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5)
    logit = _fit_linear(estimator, df, _FIELD_FEATURES, "is_unused")
    probability = (
        _training_mean(df, "is_unused", 0.5)
        if logit is None
        else 1 / (1 + F.exp(-logit))
    )
    key_cols = ["dataset_id", "table_name", "object_name"]
    return df.select(
        *key_cols, "is_holdout", "is_unused", probability.alias("p_unused")
    )


def predict_scores(context: DataFrame, holdout: str = HOLDOUT) -> DataFrame:
    """Predict each dataset's optimization score from basic counts with ridge regression."""
    df = context.selectExpr("*", f"{holdout} AS is_holdout")
    label_col = "optimization_score"
    estimator = LinearRegression(regParam=0.1, solver="normal")
    score = _fit_linear(estimator, df, _DATASET_FEATURES, label_col)
    score = _training_mean(df, label_col, 50.0) if score is None else score
    return df.select(
        "dataset_id", "is_holdout", label_col, score.alias("predicted_score")
    )
