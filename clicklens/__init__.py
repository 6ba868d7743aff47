"""Clickstream analytics on Spark.

Typed loading of a shop's raw event feed and site action log, and the
analyses built on them: session length and depth histograms, top
categories, page-to-page conversion, reproducible session samples, shopper
value tiers, category association rules and business metrics, each as a
DataFrame-to-DataFrame function, plus task runners that store results per
task and streaming versions of the loaders and counters.
"""

__version__ = "0.1.0"
