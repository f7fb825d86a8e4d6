"""Regression trees on Spark.

Trees of bounded size are trained from histograms aggregated over all partitions (``histograms``). Fully
grown trees are as large as the data, so they stay on the executors (``forests``).
"""
