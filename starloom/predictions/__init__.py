"""Models trained on sales history: forecasts, risk scores, segments and recommendations."""
