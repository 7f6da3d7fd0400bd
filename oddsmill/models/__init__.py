"""Statistical and ML models: sketches, clustering, forecasting, recommendations and topics."""
