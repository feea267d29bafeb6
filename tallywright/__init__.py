"""Turn messy operational extracts into tested, report-ready tables with Spark."""

__version__ = "0.1.0"
