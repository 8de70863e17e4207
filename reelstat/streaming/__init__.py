"""Structured Streaming jobs over landed events.

Sources are file streams (the input table's folder or the raw store), sinks
are either Spark's exactly-once file sink or ``foreachBatch`` merges whose
rules are idempotent, so a micro-batch replayed after a failure or restart
changes nothing. Progress lives in each query's checkpoint folder. No
event-time watermark is used: the model never discards a late row, so state
is kept in the stored tables, not in the stream.
"""
