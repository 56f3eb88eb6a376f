"""contrail: flight-position analytics on PySpark.

Decodes landed feed snapshots into an append-only position history, builds the
current-flights mart (units, airline, emergency label, nearest airport), and
computes activity metrics, rankings, anomaly flags, data-quality checks and
history analytics as DataFrame jobs that run in batch or Structured Streaming.
"""

__version__ = "0.1.0"
