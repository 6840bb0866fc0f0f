"""lumbung: checked, incrementally maintained warehouse tables on Spark.

Raw dealer tables and daily address files land in bronze, are cleaned and
deduplicated into silver, and are rolled up into sales and customer-service
marts in gold. Each layer is gated by data-quality checks.

Subpackages:
  functions  - column expressions (parsing, casing, bands, calendar attributes)
  sources    - declared schemas, table and CSV readers, the versioned table store
  operators  - DataFrame -> DataFrame building blocks (dedupe, upserts, checks, calendars)
  plans      - the warehouse models, quality suites, gated loads and runnable jobs
  streaming  - file-drop stream that lands address files once each
"""

__version__ = "0.1.0"
