"""Risk, prediction, segmentation, forecasting and anomaly models trained on historical invoices."""
