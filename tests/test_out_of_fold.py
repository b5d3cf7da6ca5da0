"""Test out-of-fold prediction selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from payvigil.operators.folds import out_of_fold


def test_out_of_fold_evaluates_only_required_models(spark):
    users = spark.range(5).selectExpr("nullif(int(id), 4) AS fold")
    for fold in range(3):
        users = users.withColumn(
            f"p{fold}",
            F.expr(f"if(fold != {fold}, raise_error('unneeded'), {fold + 1} / 4)"),
        )
    scores = users.select("fold", out_of_fold([F.col(f"p{fold}") for fold in range(3)]))
    assert dict(scores.collect()) == {0: 0.25, 1: 0.5, 2: 0.75, 3: None, None: 0.5}
