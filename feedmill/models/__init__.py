"""Models trained on traffic data: imputation, forecasting, audience modelling and bot detection."""
