"""Operators for preparing text corpora: filtering, cleaning, de-duplication,
mixing and tokenising documents on Spark."""
