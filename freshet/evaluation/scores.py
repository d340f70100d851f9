"""Binary classification metrics for models that predict a flood probability.

Inputs have ``label_banjir`` (boolean or 0/1) and ``score`` columns, and results are grouped by
``keys``, such as model or fold. Rows with any other label, or a score outside [0, 1], are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.domain import ALARM_THRESHOLD, FLOOD_STATUS
from freshet.evaluation.classes import compute_class_metrics, precision_recall_f1
from freshet.functions.columns import pushdown_barrier, alias_columns
from freshet.functions.levels import flood_status
from freshet.functions.numbers import is_probability
from freshet.operators.ordered import OrderedGroups

_BANDS_PER_LOG_ODDS, _LEAST_CHANCE = 1024, 1e-16


def compute_binary_metrics(
    scored: DataFrame, keys: Sequence[str] = (), threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for ``score >= threshold``."""
    is_positive = F.col("flooded")
    is_predicted_positive = F.col("score") >= threshold
    aggregates = {
        "true_pos": F.count_if(is_predicted_positive & is_positive),
        "false_pos": F.count_if(is_predicted_positive & ~is_positive),
        "false_neg": F.count_if(~is_predicted_positive & is_positive),
        "true_neg": F.count_if(~is_predicted_positive & ~is_positive),
        "accuracy": F.avg((is_predicted_positive == is_positive).cast("int")),
    }
    true_pos = F.col("true_pos")
    metrics = precision_recall_f1(
        true_pos, true_pos + F.col("false_pos"), true_pos + F.col("false_neg")
    )
    return (
        _filter_valid_scores(scored, keys)
        .groupBy(*keys)
        .agg(*alias_columns(aggregates))
        .withColumns(metrics)
    )


def compute_binary_class_metrics(
    scored: DataFrame, keys: Sequence[str] = (), threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 for both classes, plus their macro and weighted averages."""
    predictions = _filter_valid_scores(scored, keys).withColumns(
        {
            "actual": flood_status(F.col("flooded")),
            "predicted": flood_status(F.col("score") >= threshold),
        }
    )
    return compute_class_metrics(predictions, keys, tuple(FLOOD_STATUS.values()))


def compute_threshold_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count labels per distinct, unrounded score, as input for the curves and their exact areas.

    ``floods`` and ``others`` count the rows at the ``threshold``, ``true_pos`` and ``false_pos``
    count those at or above it, and ``positives`` and ``negatives`` are the group totals.
    """
    valid_scores = _filter_valid_scores(scored, keys).withColumnRenamed(
        "score", "threshold"
    )
    by_threshold_desc = OrderedGroups(valid_scores, keys, [-F.col("threshold")])
    counts = by_threshold_desc.running_totals(
        _count_labels_by_threshold(valid_scores, keys),
        {"true_pos": F.col("floods"), "false_pos": F.col("others")},
    )
    return counts.withColumnsRenamed(
        {"true_pos_total": "positives", "false_pos_total": "negatives"}
    )


def compute_roc_points(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute every ROC curve point from the output of :func:`compute_threshold_counts`."""
    return counts.select(
        *keys,
        "threshold",
        "true_pos",
        "false_pos",
        F.try_divide("true_pos", "positives").alias("tpr"),
        F.try_divide("false_pos", "negatives").alias("fpr"),
    )


def compute_precision_recall_points(
    counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute every precision-recall point from the output of :func:`compute_threshold_counts`."""
    return counts.select(
        *keys,
        "threshold",
        _predicted_positives().alias("flagged"),
        "true_pos",
        (F.col("true_pos") / _predicted_positives()).alias("precision_rate"),
        F.try_divide("true_pos", "positives").alias("recall_rate"),
    )


def compute_curve_areas(
    counts: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute exact ROC AUC and step-wise average precision; null unless both classes are present.

    Extra ``aggregates`` over the :func:`compute_threshold_counts` output run in the same pass.
    """
    positives = F.sum("floods")
    negatives = F.sum("others")
    concordant_pairs = F.sum(
        F.col("others") * (F.col("true_pos") - F.col("floods") / 2)
    )
    precision_sum = F.sum(
        F.col("floods") * (F.col("true_pos") / _predicted_positives())
    )
    return counts.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        F.when(negatives > 0, F.try_divide(precision_sum, positives)).alias(
            "average_precision"
        ),
        *alias_columns(aggregates),
    )


def compute_single_pass_auc(
    scored: DataFrame, keys: Sequence[str], **sum_exprs: Column
) -> DataFrame:
    """Compute exact ROC AUC in a single scan of ``scored``, for scores that are costly to compute.

    Distinct scores are ranked within narrow log-odds bands, then the bounded set of bands is
    ranked. Each of ``sum_exprs`` is evaluated on ``threshold``, ``floods`` and ``others`` and summed.
    """
    score, pos_count, neg_count = map(F.col, ("threshold", "floods", "others"))
    log_odds = F.log(score + _LEAST_CHANCE) - F.log(1 - score + _LEAST_CHANCE)
    cum_pos_in_band = F.sum(pos_count).over(
        Window.partitionBy(*keys, "band").orderBy(score.desc())
    )
    pos_in_higher_bands = (
        F.sum(pos_count).over(Window.partitionBy(*keys).orderBy(F.desc("band")))
        - pos_count
    )
    projected = scored.select(
        *keys, "label_banjir", pushdown_barrier({"score": F.col("score")})
    )
    band_totals = (
        _count_labels_by_threshold(
            _filter_valid_scores(projected, keys).withColumnRenamed(
                "score", "threshold"
            ),
            keys,
        )
        .withColumn("band", F.floor(log_odds * _BANDS_PER_LOG_ODDS))
        .withColumns(
            {"pairs_won": neg_count * (cum_pos_in_band - pos_count / 2), **sum_exprs}
        )
        .groupBy(*keys, "band")
        .agg(
            *alias_columns(
                {
                    name: F.sum(name)
                    for name in ("floods", "others", "pairs_won", *sum_exprs)
                }
            )
        )
        .withColumn("pairs_won", F.col("pairs_won") + neg_count * pos_in_higher_bands)
    )
    positives = F.sum(pos_count)
    negatives = F.sum(neg_count)
    return band_totals.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum("pairs_won"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        *alias_columns({name: F.sum(name) for name in sum_exprs}),
    )


def log_loss_at_threshold(eps: float = 1e-7) -> Column:
    """Return the total log loss of the rows at a ``threshold``, flooring probabilities at ``eps``."""
    log_prob_pos = F.log(F.greatest("threshold", F.lit(eps)))
    log_prob_neg = F.log(F.greatest(1 - F.col("threshold"), F.lit(eps)))
    return F.abs(F.col("floods") * log_prob_pos + F.col("others") * log_prob_neg)


def compute_ranking_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`compute_curve_areas` metrics directly from scored rows."""
    return compute_curve_areas(compute_threshold_counts(scored, keys), keys)


def estimate_auc(
    scored: DataFrame, keys: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Estimate ROC AUC to within ``1.2 / n_quantiles`` in one pass, without sorting the rows.

    A quantile sketch reduces each class's scores to ``n_quantiles`` evenly spaced quantiles, which
    are compared exactly. The error bound is rank-based, so it holds however tightly scores cluster.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = (
        _filter_valid_scores(scored, keys)
        .groupBy(*keys, "flooded")
        .agg(
            F.count("*").alias("cases"),
            F.percentile_approx("score", percentiles, 10 * n_quantiles).alias("scores"),
        )
    )
    is_positive = F.col("flooded")
    # A RANGE frame includes ties, so the ascending and descending windows both count them.
    neg_count = F.count_if(~is_positive)
    neg_at_or_below = neg_count.over(Window.partitionBy(*keys).orderBy("score"))
    neg_at_or_above = neg_count.over(Window.partitionBy(*keys).orderBy(F.desc("score")))
    neg_fraction_below = (neg_at_or_below + n_quantiles - neg_at_or_above) / (
        2 * n_quantiles
    )

    def get_class_count(condition: Column) -> Column:
        return F.zeroifnull(F.max(F.when(condition, F.col("cases"))))

    return (
        sketches.select(*keys, "flooded", "cases", F.explode("scores").alias("score"))
        .withColumn("beaten", neg_fraction_below)
        .groupBy(*keys)
        .agg(
            get_class_count(is_positive).alias("positives"),
            get_class_count(~is_positive).alias("negatives"),
            F.when(neg_count > 0, F.avg(F.when(is_positive, F.col("beaten")))).alias(
                "roc_auc"
            ),
        )
    )


def _filter_valid_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    label = F.col("label_banjir").cast("int")
    valid_scores = scored.where(label.isin(0, 1) & is_probability(F.col("score")))
    return valid_scores.select(*keys, (label == 1).alias("flooded"), "score")


def _count_labels_by_threshold(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "threshold").agg(
        F.count_if("flooded").alias("floods"),
        F.count_if(~F.col("flooded")).alias("others"),
    )


def _predicted_positives() -> Column:
    return F.col("true_pos") + F.col("false_pos")
