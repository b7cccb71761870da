"""pulsewatch: heartbeat liveness analytics on Apache Spark.

Heartbeats from the instances of many applications are grouped into
tumbling event-time windows, each application with its own window size,
grace period and clock.  When a window closes, the instances that were
live in the application's previous closed window but sent nothing in this
one are reported to the application's destination.  The same rules run as
batch DataFrame jobs over history, as repeated incremental batch runs, and
as a checkpointed Structured Streaming job.
"""

__version__ = "0.1.0"
