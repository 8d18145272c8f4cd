"""Structured Streaming jobs.

Sinks written from ``foreachBatch`` are partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a retried micro-batch replaces exactly its own output; together with
the query checkpoint this gives exactly-once results across stops, restarts and replays.
"""
