"""Test the stacking models against Spark ML logistic regression."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from payvigil.operators.folds import assign_folds
from payvigil.plans import scores
from payvigil.sources.scratch import materialize
from payvigil.sources.tables import read_table

MODELS = list(scores.CURRENT_MODELS)


@pytest.fixture
def scored(spark, awkward_dir):
    users_df = read_table(spark, awkward_dir, "users").select("id_user", "is_fraud")
    return materialize(
        assign_folds(
            users_df.join(read_table(spark, awkward_dir, "risk_scores"), "id_user")
        )
    )


@pytest.mark.parametrize(
    ("query", "degree", "weight"),
    [(scores.logistic_stack, 1, 1.0), (scores.polynomial_stack, 2, 0.5)],
)
def test_stacking_models_match_spark_ml(
    spark, awkward_dir, scored, query, degree, weight
):
    assembled_df = VectorAssembler(inputCols=MODELS, outputCol="scores").transform(
        scored
    )
    features_df = PolynomialExpansion(
        degree=degree, inputCol="scores", outputCol="features"
    ).transform(assembled_df)
    predictions_by_fold = []
    for fold in range(5):
        train_df = features_df.filter(F.col("fold") != fold).coalesce(1)
        reg_param = 1 / (weight * train_df.count())
        model = LogisticRegression(
            labelCol="is_fraud", regParam=reg_param, standardization=False, tol=1e-9
        ).fit(train_df)
        predictions_by_fold.append(
            dict(
                model.transform(features_df)
                .select("id_user", vector_to_array("probability")[1])
                .collect()
            )
        )

    actual = query(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        scored.select("id_user", "fold").collect()
    )
    for id_user, fold, score in actual:
        out_of_fold_predictions = (
            predictions_by_fold if fold is None else [predictions_by_fold[fold]]
        )
        assert score == pytest.approx(
            np.mean([predictions[id_user] for predictions in out_of_fold_predictions]),
            abs=1e-6,
        )
