"""LSTM close-price forecaster: the network implementation, plus scoring and training on Spark."""
