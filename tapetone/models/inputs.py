"""Input and output columns shared by all direction models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.numbers import all_not_null
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import MODEL_FEATURES

INDICATOR_PREFIX = "ticker_"


def input_names(model_columns: DataFrame) -> list[str]:
    """Return a saved model's input names, ordered by slot."""
    slots = model_columns.select("slot", "feature_name").collect()
    return [name for _, name in sorted(slots)]


def input_values(names: Sequence[str]) -> Column:
    """Assemble the named inputs into an array column.

    Each name is a model feature or a one-hot ticker indicator. Unknown names default to 0, so a
    model stays usable after a feature is removed or a ticker is added.
    """

    def resolve_input(name: str) -> Column:
        if name in MODEL_FEATURES:
            return F.col(name)
        if name.startswith(INDICATOR_PREFIX):
            return F.col("ticker") == name.removeprefix(INDICATOR_PREFIX)
        return F.lit(0)

    return F.array(*(resolve_input(name).cast("double") for name in names)).cast(
        "array<double>"
    )


def has_all_features() -> Column:
    """Check that all model features are non-null. No model scores incomplete rows."""
    return all_not_null(MODEL_FEATURES)


def model_inputs(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each row's input array, with flags for a known ticker and complete features."""
    indicator = F.concat(F.lit(INDICATOR_PREFIX), "ticker")
    return features.select(
        *DAY_KEY,
        input_values(names).alias("inputs"),
        indicator.isin(list(names)).alias("known_ticker"),
        has_all_features().alias("complete"),
    )


def with_direction(scored_df: DataFrame) -> DataFrame:
    """Add the predicted direction and confidence from ``p_up``; exactly 0.5 maps to DOWN."""
    p_up = F.col("p_up")
    is_up = p_up > 0.5
    return scored_df.withColumns(
        {
            "prediction": is_up.cast("int"),
            "p_down": 1 - p_up,
            "direction": F.when(is_up, "UP").when(~is_up, "DOWN"),
            "confidence": F.greatest(p_up, 1 - p_up),
        }
    )
