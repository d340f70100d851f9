"""Tests for per-epoch evaluation of the recurrent network."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from freshet.evaluation.scores import compute_single_pass_auc
from freshet.models.examples import Examples, sequence_examples
from freshet.models.training import side
from tests.support import pairwise_auc


def test_single_pass_auc_is_exact_and_scores_each_row_once(spark):
    scores = [0.0, 1.0, 0.5, 0.5 + 1e-9, 0.5 + 2e-9, 0.25, 1e-300]
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def compute_score(row_id):
        udf_calls.add(1)
        return scores[row_id % 7]

    labelled_df = spark.range(90).selectExpr(
        "id", "id % 2 AS side", "id % 11 < 4 AS label_banjir"
    )
    scored_df = labelled_df.withColumn("score", compute_score("id"))
    auc_df = compute_single_pass_auc(
        scored_df, ["side"], cases=F.col("floods") + F.col("others")
    )
    aucs = [
        pairwise_auc((n % 11 < 4, scores[n % 7]) for n in range(start, 90, 2))
        for start in (0, 1)
    ]
    assert [(row.roc_auc, row.cases) for row in sorted(auc_df.collect())] == [
        (auc, 45) for auc in aucs
    ]
    assert udf_calls.value == 90
