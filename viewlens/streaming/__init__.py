"""Streaming queries that incrementally update stored tables as files arrive.

Each ``start_*`` function takes a streaming DataFrame and an output folder for the query's
checkpoint and tables. The tables are readable immediately, even before any file arrives. A query
restarted on the same folder resumes from its checkpoint with exactly-once semantics. No watermark
is used, so late data is never dropped.
"""
