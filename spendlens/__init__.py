"""spendlens: per-application features, sequences, scores and rank blends on Spark.

The library turns a log of card transactions into per-application features,
model inputs, model scores and a blended final score.  Every job is a Spark
DataFrame plan; Python code inside tasks is limited to the NumPy forward pass of
the recurrent models and a few vectorised helpers.
"""

__all__ = ["session", "schema"]
