"""Monitoring signals learned from the logs with Spark ML."""
