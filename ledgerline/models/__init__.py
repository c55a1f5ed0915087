"""Spark ML jobs built on the credit reports: behaviour clusters, churn risk and spend forecasts."""
