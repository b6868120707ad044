"""Sales forecasting and bill-of-materials planning on Spark."""

__version__ = "0.1.0"
