"""Security audit-log analytics on Spark.

Raw audit records (nested JSON) are loaded into a day-partitioned Parquet
lake; detectors and reports run over the lake as lazy DataFrame plans.

Layout:
    functions/  column expressions (time parsing, minute gaps, record ids)
    sources/    readers and writers (project tables, raw JSON, the lake)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, tables_dir)
    streaming/  Structured Streaming versions of the ingest and detection jobs
"""

__version__ = "0.1.0"
