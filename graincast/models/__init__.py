"""Price model training and recursive forecasting on Spark."""
