"""Structured Streaming jobs: corpus lines and link changes arriving over time.

Every job is a ``readStream`` over a folder of Parquet files with a
``foreachBatch`` sink. Each micro-batch writes only under its own batch id,
so a batch that is replayed after a failure overwrites its earlier attempt
instead of adding to it, and the stream's checkpoint makes a restarted job
continue after the last committed batch.
"""
