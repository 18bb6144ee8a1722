"""tidewater: ship emissions, position and sea-forecast analytics on Spark.

Layout:

- ``functions``: ``Column -> Column`` helpers (ratios, labels, parsing, geodesy).
- ``sources``: readers of the landed inputs and the table sinks they write to.
- ``operators``: DataFrame -> DataFrame building blocks (staging, marts,
  the nearest-forecast join, track segmentation, sketches, graph and ML steps).
- ``plans``: named jobs that take ``(spark, root)`` and return a DataFrame.
- ``streaming``: Structured Streaming jobs over the landed position messages.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
