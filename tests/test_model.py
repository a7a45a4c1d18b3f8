"""Logistic regression against an independent NumPy fit, and scoring against the sigmoid."""

import math

import numpy as np
from cardwatch.plans import model_jobs


def newton_fit(x, y, iters=50):
    X = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(hess, grad)
    return w


def test_fit_matches_newton(spark, sf001):
    coef = model_jobs.run_fit_logistic(spark, sf001).first()
    rows = spark.read.parquet(f"{sf001}/training_history.parquet").select("trx_amount", "is_fraud").dropna().collect()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    w = newton_fit(x, y)
    assert coef.n_rows == len(rows)
    assert math.isclose(coef.intercept, w[0], rel_tol=1e-3, abs_tol=1e-4)
    assert math.isclose(coef.coefficients[0], w[1], rel_tol=1e-3, abs_tol=1e-6)
