"""slowscope: Spark-native analytics for document-database server logs.

The package turns raw JSON server log lines into typed slow-query,
authentication and connection tables, and answers a catalogue of reports
over them as plain ``DataFrame -> DataFrame`` functions.

Layout:
    sources/    readers for raw log lines, ingested tables and snapshots
    functions/  column expressions: filters, normalisation, JSON, time parsing
    operators/  reports and analyses, one module per report family
    plans/      whole jobs: ingest, merge, exports, and dataset-level runners
    streaming/  Structured Streaming ingest and windowed aggregation
"""

__version__ = "0.1.0"
