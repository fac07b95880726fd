"""Models trained on the landed events: bot scoring, forecasting, segmentation and anomaly detection."""
