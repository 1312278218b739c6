"""Preprocessing jobs compared with a plain-Python preprocessing of the same frame."""

import math
from collections import Counter

import pytest

from churnlake.plans import ml_jobs

NUMERIC = ["age", "annual_income_usd", "total_orders", "avg_order_value"]
CATEGORICAL = ["country", "gender"]


def _median(values):
    v = sorted(values)
    n = len(v)
    return None if n == 0 else (v[(n - 1) // 2] + v[n // 2]) / 2


def _mode(values):
    counts = Counter(values)
    return None if not counts else min(counts, key=lambda k: (-counts[k], k))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def frame_rows(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, ml_jobs.training_frame(spark, folder).collect()


def _prep(rows):
    med = {c: _median([r[c] for r in rows if r[c] is not None]) for c in NUMERIC}
    mode = {c: _mode([r[c] for r in rows if r[c] is not None]) for c in CATEGORICAL}
    cats = {c: sorted({r[c] for r in rows if r[c] is not None}) for c in CATEGORICAL}
    return med, mode, cats


def test_fill_values(spark, frame_rows):
    folder, rows = frame_rows
    med, mode, _ = _prep(rows)
    assert {r.feature: r.fill for r in ml_jobs.impute_median(spark, folder).collect()} == med
    assert {r.feature: r.fill for r in ml_jobs.impute_mode(spark, folder).collect()} == mode


def test_approximate_median_within_rank_bound(spark, frame_rows):
    folder, rows = frame_rows
    got = {r.feature: r.fill for r in ml_jobs.approx_median_impute(spark, folder).collect()}
    for c in NUMERIC:
        values = sorted(r[c] for r in rows if r[c] is not None)
        k = len(values)
        below = sum(1 for v in values if v < got[c])
        upto = sum(1 for v in values if v <= got[c])
        assert got[c] in values
        assert below - 0.01 * k <= k / 2 <= upto + 0.01 * k


def test_feature_arrays(spark, frame_rows):
    folder, rows = frame_rows
    med, mode, cats = _prep(rows)
    want = []
    for r in rows:
        vec = [r[c] if r[c] is not None else med[c] for c in NUMERIC]
        for c in CATEGORICAL:
            v = r[c] if r[c] is not None else mode[c]
            vec += [1.0 if v == x else 0.0 for x in cats[c]]
        want.append((tuple(vec), r.churn))
    got = [(tuple(r.features), r.churn) for r in ml_jobs.feature_assembly(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    assert all(not any(math.isnan(x) for x in f) for f, _ in got)


def _lenient(v):
    import re

    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        if re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))", t):
            return float(t)
    return None


def _request_features(spark, folder, med, mode):
    import json

    from churnlake.sources.layers import read_table

    out = {}
    for r in read_table(spark, folder, "score_requests").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        recs = body.get("dataframe_records") if isinstance(body, dict) else None
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            rec = rec if isinstance(rec, dict) else {}
            num = []
            for c in NUMERIC:
                x = _lenient(rec.get(c))
                num.append(med[c] if x is None or math.isnan(x) else x)
            cat = {}
            for c in CATEGORICAL:
                v = rec.get(c)
                cat[c] = mode[c] if v is None else (v if isinstance(v, str) else json.dumps(v))
            out[(r.request_id, i)] = (num, cat)
    return out


def test_one_hot_of_requests(spark, frame_rows):
    folder, rows = frame_rows
    med, mode, cats = _prep(rows)
    feats = _request_features(spark, folder, med, mode)
    got = {(r.request_id, r.record_index): r for r in ml_jobs.one_hot_encode(spark, folder).collect()}
    assert set(got) == set(feats)
    for key, (_, cat) in feats.items():
        for c in CATEGORICAL:
            assert list(got[key][f"{c}_vec"]) == [1.0 if cat[c] == x else 0.0 for x in cats[c]]


def test_predictions_follow_the_exact_minimiser(spark, data_dir):
    import numpy as np

    from tests.test_ml import _newton

    folder = f"{data_dir}/sf0.001"
    rows = ml_jobs.training_frame(spark, folder).collect()
    med, mode, cats = _prep(rows)
    fa = ml_jobs.feature_assembly(spark, folder).collect()
    w = _newton(np.array([r.features for r in fa]), np.array([r.churn for r in fa], dtype=float))
    feats = _request_features(spark, folder, med, mode)
    got = {(r.request_id, r.record_index): r for r in ml_jobs.logistic_predict(spark, folder).collect()}
    assert set(got) == set(feats)
    for key, (num, cat) in feats.items():
        x = num + [1.0 if cat[c] == v else 0.0 for c in CATEGORICAL for v in cats[c]]
        p = 1 / (1 + math.exp(-(w[0] + float(np.dot(w[1:], x)))))
        assert abs(got[key].probability - p) <= 1e-3 * p
        if abs(p - 0.5) > 1e-3:
            assert got[key].prediction == int(p > 0.5)
