"""Classification metrics for models that predict a risk level.

Inputs have ``actual`` and ``predicted`` columns, and results are grouped by ``keys``, such as model
or fold. Rows where either column is not exactly a valid risk level are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.domain import RISK_LEVELS
from freshet.functions.columns import explode_rows, alias_columns
from freshet.functions.numbers import ratio_or_zero
from freshet.operators.grids import sums_on_grid

_METRIC_COLUMNS = ("precision_rate", "recall_rate", "f1")


def compute_confusion_counts(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in each cell of the 4x4 confusion matrix of actual and predicted levels."""
    grid = {"actual": RISK_LEVELS, "predicted": RISK_LEVELS}
    return sums_on_grid(
        _filter_valid_predictions(predictions, RISK_LEVELS),
        keys,
        grid,
        {"cases": F.lit(1)},
    )


def precision_recall_f1(
    true_pos: Column, predicted_pos: Column, actual_pos: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 for one class from its counts, using 0 where undefined."""
    return {
        "precision_rate": ratio_or_zero(true_pos, predicted_pos),
        "recall_rate": ratio_or_zero(true_pos, actual_pos),
        "f1": ratio_or_zero(2 * true_pos, predicted_pos + actual_pos),
    }


def compute_class_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    classes: Sequence[str] = RISK_LEVELS,
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus their 'macro' and 'weighted' averages."""
    count_exprs = {"cases": F.count("*")}
    for label in classes:
        is_actual = F.col("actual") == label
        is_predicted = F.col("predicted") == label
        count_exprs[f"{label}_actual"] = F.count_if(is_actual)
        count_exprs[f"{label}_predicted"] = F.count_if(is_predicted)
        count_exprs[f"{label}_hits"] = F.count_if(is_actual & is_predicted)

    class_rows = []
    for label in classes:
        support = F.col(f"{label}_actual")
        metrics = precision_recall_f1(
            F.col(f"{label}_hits"), F.col(f"{label}_predicted"), support
        )
        class_rows.append({"class_name": label, "support": support, **metrics})
    total = F.col("cases")
    macro = {"class_name": "macro", "support": total}
    weighted = {"class_name": "weighted", "support": total}
    for metric in _METRIC_COLUMNS:
        macro[metric] = sum(row[metric] for row in class_rows) / len(class_rows)
        weighted[metric] = F.try_divide(
            sum(row[metric] * row["support"] for row in class_rows), total
        )

    accuracy = F.try_divide(sum(F.col(f"{label}_hits") for label in classes), total)
    counts = (
        _filter_valid_predictions(predictions, classes)
        .groupBy(*keys)
        .agg(*alias_columns(count_exprs))
        .where(total > 0)
    )
    return counts.select(
        *keys, explode_rows([*class_rows, macro, weighted]), accuracy.alias("accuracy")
    )


def _filter_valid_predictions(
    predictions: DataFrame, classes: Sequence[str]
) -> DataFrame:
    return predictions.where(
        F.col("actual").isin(*classes) & F.col("predicted").isin(*classes)
    )
