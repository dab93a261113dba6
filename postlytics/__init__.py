"""Social media analytics on Spark: ingestion, cleaning, rankings and lexicon-based sentiment analysis."""

__version__ = "0.1.0"
