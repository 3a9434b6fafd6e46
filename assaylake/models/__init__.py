"""Models trained on the silver tables: clustering, forecasting, prediction and anomaly detection."""
