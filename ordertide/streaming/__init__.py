"""Structured Streaming versions of the flow: publish, collect, curate, de-duplicate.

Each job reads a stream, applies the same DataFrame operators as the batch
jobs, and writes through a checkpointed query.  Sinks written from
``foreachBatch`` overwrite the micro-batch's own partition (named by the
batch id Spark replays after a failure), so a restart neither loses nor
repeats rows.
"""
