"""Fund beta forecasting and forecast evaluation."""
