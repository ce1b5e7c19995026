"""hygrocast: room-climate analytics on Spark.

Lands smart-home sensor events, averages them into 15-minute series,
joins outdoor weather, derives humidity and lag features, trains
boosted-tree forecasts and turns them into ventilation advice, for many
homes at once.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
