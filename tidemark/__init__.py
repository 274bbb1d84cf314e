"""tidemark: change-data-capture jobs on Spark.

Reads database snapshots and landed MySQL / SQL Server change logs, turns
them into typed change frames, JSON envelopes or add/withdraw streams, keeps
upserted lake copies of the source tables, and archives text streams to
rolling hourly files.
"""
