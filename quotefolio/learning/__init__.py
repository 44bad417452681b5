"""Machine learning on market data: factor models, classification, forecasting and topic models."""
