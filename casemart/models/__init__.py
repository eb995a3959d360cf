"""Models trained on warehouse data: forecasting, alerting, peer grouping and imputation."""
