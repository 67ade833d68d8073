"""Weather station analytics on Spark: from API responses to next-day temperature forecasts."""

__version__ = "0.1.0"
