"""Models: clustering, isolation forest, trip models, forecasting and their metrics."""
