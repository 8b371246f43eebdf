"""Feature drift monitoring: track model input distributions to decide when to retrain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.functions.times import month_start
from tapetone.operators.features import MODEL_FEATURES

PERCENTILES = (1, 25, 50, 75, 99)


def compute_monthly_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate monthly quantiles of each model feature's non-null values.

    Each estimate is an observed value, with a rank error of at most ``n / accuracy`` for ``n``
    values. Tasks shuffle one small sketch per feature and month instead of their rows.
    """
    feature_values = features.select(
        month_start(F.col("date")).alias("month_start"),
        *(F.col(name).cast("double") for name in MODEL_FEATURES),
    ).unpivot("month_start", list(MODEL_FEATURES), "feature", "value")
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return (
        feature_values.groupBy("feature", "month_start")
        .agg(F.count("value").alias("value_count"), estimates.alias("estimates"))
        .select("*", exploded_estimates.alias("percent", "estimate"))
        .select("feature", "month_start", "percent", "value_count", "estimate")
    )
