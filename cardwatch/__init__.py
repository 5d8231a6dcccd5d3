"""cardwatch: batch analytics for card-payment fraud data on Spark.

Layers: Bronze (loaded transactions), Silver (staging view and fraud features), Gold (fraud mart
and hourly report), plus data-quality checks, loaders and streaming variants of the reports.
"""

__version__ = "0.1.0"
