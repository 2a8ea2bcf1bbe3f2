"""logscope: web access-log analytics on Spark.

Parses Common Log Format lines into typed records, reports status codes and
the busiest clients, counts errors over event-time windows in batch and as a
stream, and writes results to overwrite or keyed-upsert sinks. Everything is
built from Spark's own DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
