import math

import numpy as np
import pytest
from churnlake.operators.ml.frame import LabelError, training_frame
from churnlake.plans import ml_jobs, silver_jobs


def test_label_checks(spark):
    with pytest.raises(LabelError):
        training_frame(spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "age int, churn int"))
    with pytest.raises(LabelError):
        training_frame(spark.createDataFrame([(1, 1), (2, 1)], "age int, churn int"))
    with pytest.raises(LabelError):
        training_frame(spark.createDataFrame([(1,)], "age int"))


def _newton(X, y):
    X1 = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(X1.shape[1])
    reg = np.r_[0.0, np.ones(X1.shape[1] - 1)]
    for _ in range(100):
        p = 1 / (1 + np.exp(-(X1 @ w)))
        g = X1.T @ (p - y) + reg * w
        h = (X1.T * (p * (1 - p))) @ X1 + np.diag(reg)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_matches_newton_solution(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    feats = ml_jobs.feature_assembly(spark, tables).toPandas()
    w = _newton(np.array(feats.features.tolist()), feats.churn.to_numpy(float))
    got = ml_jobs.logistic_fit(spark, tables).toPandas().coefficient.to_numpy()
    assert len(got) == len(w)
    assert np.all(np.abs(got - w) <= np.maximum(1e-3 * np.abs(w), 1e-6))


def test_batch_scoring_covers_current_customers(spark, data_dir):
    from churnlake.operators import customers

    tables = f"{data_dir}/sf0.001"
    scored = ml_jobs.churn_batch_scoring(spark, tables).collect()
    current = customers.current_state(silver_jobs.silver(spark, tables)).select("customer_id").collect()
    assert sorted(r.customer_id for r in scored) == sorted(r.customer_id for r in current)
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in scored)
    assert {r.model_version for r in scored} == {1}
