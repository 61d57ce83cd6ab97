"""Build labelled text corpora and train, evaluate, apply and monitor spam classifiers on Spark."""

__version__ = "0.1.0"
