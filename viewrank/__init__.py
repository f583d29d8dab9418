"""Content popularity on Spark: rank shows by audience, then publish and serve the rankings."""

__version__ = "0.1.0"
