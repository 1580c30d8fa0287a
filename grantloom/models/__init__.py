"""Models trained on warehouse data: classification, clustering, forecasting and recommendation."""
