"""Traffic statistics for packet-header exports on Spark.

Packet traces exported as tab-separated header fields are loaded into a
partitioned packet store and reduced, with DataFrame operations only, to
per-trace traffic features, reports, anomaly checks and models.
"""

__version__ = "0.1.0"
