"""Incremental and streaming runs of the liveness rules.

:class:`~pulsewatch.streaming.incremental.IncrementalReports` applies the
rules to one slice of the heartbeat topic at a time, carrying per-application
state (clock, open windows, last reported live set) between slices in
Parquet tables.  Repeated batch runs over offset ranges and the micro-batches
of a Structured Streaming query (``foreachBatch``) both drive it, so a
stream gives exactly the reports of one batch run over the same records.
"""
