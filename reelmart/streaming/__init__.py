"""Incremental table updates with Structured Streaming.

Each ``keep_*`` function takes a streaming DataFrame and returns a writer to start with the trigger
of your choice. Late data is never dropped. Replaying a micro-batch after a crash is idempotent,
because each of its writes is tagged with the batch's label.
"""
