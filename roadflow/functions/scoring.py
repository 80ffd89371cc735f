"""Scoring expressions for models stored as one row of weights per speed level."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadflow.functions.columns import sql_let
from roadflow.functions.speed import N_LEVELS


def model_feature_count(weights: str = "weights") -> Column:
    """Return a model's feature count, or null unless every level has a complete row of weights."""
    width = f"array_size(get({weights}, 0))"
    is_complete_row = (
        f"array_size(row) = {width} AND array_size(array_compact(row)) = {width}"
    )
    is_valid_matrix = f"array_size({weights}) = {N_LEVELS} AND forall({weights}, row -> {is_complete_row})"
    return expr(f"CASE WHEN {is_valid_matrix} THEN {width} END")


def argmax_level(level_margins: str = "margins") -> Column:
    """Return the level with the largest margin, breaking ties by the lowest level."""
    return expr(f"int(array_position({level_margins}, array_max({level_margins})) - 1)")


def log_loss(level_margins: str = "margins", label: str = "label") -> Column:
    """Compute the label's negative log softmax probability, which is finite for finite margins."""
    sum_exp = (
        f"aggregate({level_margins}, 0D, (sum, margin) -> sum + exp(margin - top))"
    )
    loss = f"top - get({level_margins}, {label}) + ln({sum_exp})"
    return expr(sql_let("top", f"array_max({level_margins})", loss))
