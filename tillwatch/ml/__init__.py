"""Fraud classification, model evaluation, peer grouping and anomaly scoring."""
