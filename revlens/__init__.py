"""revlens: review analytics on Spark.

Cleans app-store review tables, scores sentiment, ranks TF-IDF keywords,
clusters them into themes, tags reviews with themes and loads a star schema,
all as DataFrame transformations that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
