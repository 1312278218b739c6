"""Churn model: training frame, split, preprocessing, logistic regression, metrics, registry and scoring."""
