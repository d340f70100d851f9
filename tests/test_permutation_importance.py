"""Test permutation importance against a pairwise AUC reference. All data is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.models import explain
from freshet.models.classifiers import AnomalyBooster
from freshet.models.examples import Examples
from freshet.operators.sampling import random_draw
from tests.support import shuffled_rows, collect_tuples

FEATURES = tuple(f"measure_{i}" for i in range(6))
ROWS = 600


@pytest.fixture(scope="module")
def cases(spark):
    feature_exprs = [f"pmod(hash(id, '{name}'), 9) AS {name}" for name in FEATURES]
    label_expr = f"{' + '.join(FEATURES)} + pmod(hash(id), 20) > 35 AS label_banjir"
    return Examples(
        spark.range(ROWS).selectExpr("id", *feature_exprs, label_expr),
        FEATURES,
        ids=("id",),
    )


@pytest.fixture(scope="module")
def model(cases):
    return AnomalyBooster.fit(cases, maxIter=5)


def test_aucs_are_exact_without_shuffling_every_score(spark, model, cases, monkeypatch):
    monkeypatch.setattr(explain, "_ROWS_PER_BAND", 150, raising=False)
    with shuffled_rows(spark) as shuffle_sizes:
        actual = explain.permutation_importance(model, cases, seed=7).collect()
    base_pdf, permuted_pdf = (
        cases.rows.orderBy(random_draw(["id"], seed)).toPandas() for seed in (7, 8)
    )

    def compute_auc(pdf):
        scored_pdf = model.score(spark.createDataFrame(pdf)).toPandas()
        positives, negatives = (
            scored_pdf.score[scored_pdf.label_banjir == label]
            for label in (True, False)
        )
        return (
            np.sign(
                np.subtract.outer(positives.to_numpy(), negatives.to_numpy())
            ).mean()
            + 1
        ) / 2

    expected = {
        name: compute_auc(base_pdf.assign(**{name: permuted_pdf[name]}))
        for name in FEATURES
    }
    assert {row.feature: row.shuffled_auc for row in actual} == pytest.approx(
        expected, abs=1e-12
    )
    assert actual[0].base_auc == pytest.approx(compute_auc(base_pdf), abs=1e-12)
    assert max(shuffle_sizes) <= ROWS


@pytest.mark.parametrize("kept", ["false", "id = 3", "label_banjir"])
def test_auc_is_null_without_both_classes(model, cases, kept):
    importance_df = explain.permutation_importance(model, cases.where(F.expr(kept)))
    assert collect_tuples(importance_df.select("base_auc", "shuffled_auc")) == [
        (None, None)
    ] * len(FEATURES)
