"""Models trained on trips: duration, fare and tip prediction, demand forecasting, zone clustering and anomalies."""
