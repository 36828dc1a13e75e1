"""Rating analytics, rating prediction and recommendation on Apache Spark."""

__version__ = "0.1.0"
