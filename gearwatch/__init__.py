"""gearwatch: condition monitoring of gearbox vibration readings on Spark.

The package lands raw readings as a validated bronze table, profiles how
damaged and healthy equipment differ, trains and tunes tree classifiers with
Spark ML, and scores batches and streams with one fitted pipeline.

Layout:

- ``functions``: column expressions (label cleaning, seeded uniform draws,
  numeric parsing) shared by every job.
- ``sources``: declared schemas, table readers, the synthetic corpus
  generator and parsers for CSV lines, JSON messages and asset records.
- ``operators``: DataFrame-to-DataFrame building blocks (bronze landing,
  sampling, profiling, metrics, asset master data, fleet reports).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the message feed.
"""

CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]
HEALTHY = "HEALTHY"
DAMAGED = "DAMAGED"
CLASSES = [HEALTHY, DAMAGED]
DEFAULT_SEED = 42
