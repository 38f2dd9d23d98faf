"""End-to-end jobs. Each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the project tables as ``<name>.parquet``:
``trail_records`` (delivered records), ``raw_lines`` (raw log text) and
``lake_events`` (the lake from earlier loads). Jobs that write data write
into a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""
