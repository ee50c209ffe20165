"""keyflow: ingest JSON user records into a keyed, partitioned Parquet table with Spark.

Records arrive on a topic or in JSON Lines exports. They are decoded, parsed, validated and
cleaned, then upserted by key into a table partitioned by country, state and city, which serves an
up-to-date snapshot view and a cheaper read-optimised view, and is kept fast by compaction,
version expiry, bucketing, Z-ordering and column statistics.
"""

__version__ = "0.1.0"
