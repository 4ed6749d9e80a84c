"""Encoding, training, tuning, scoring and evaluation on top of ``pyspark.ml``."""
