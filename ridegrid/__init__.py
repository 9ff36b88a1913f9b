"""ridegrid: bike-share trip warehouse and analytics on Spark.

The package turns monthly ride CSV files and a station snapshot into three
published tables (ride fact, station dimension, rides with route means) and
offers reports, sketches, models and streaming jobs over them.  Everything is
expressed as lazy DataFrame transformations so Catalyst can push filters into
the Parquet scans, prune columns and pick join strategies.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
