"""Structured Streaming jobs: lake ingest, raw-line parsing, live detection, dedup.

Sources are file streams of delivered records (Parquet files with the
``trail_records`` layout) or of raw lines (the ``raw_lines`` layout), read in
the order the files arrive. Stateless jobs use the file sink, whose commit
log makes restarts exactly-once. Stateful jobs run each micro-batch through
``foreachBatch`` and write every output, and their state, under the batch id:
a replayed batch overwrites what it wrote before, so a restart neither loses
nor repeats rows.
"""
