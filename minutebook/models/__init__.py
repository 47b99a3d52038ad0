"""Models trained on traffic data: forecasting, batch cost and failure risk, tenant clustering and anomaly detection."""
