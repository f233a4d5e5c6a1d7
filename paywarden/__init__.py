"""Payment fraud analytics on Spark: load, derive features, train, evaluate and score."""

__version__ = "0.1.0"
