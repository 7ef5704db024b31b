"""encore: implicit-feedback music recommendation on Spark.

The library turns listening data (play counts per listener and artist, an
artist catalogue, a raw listen log and raw CSV exports) into cleaned
interactions, per-listener train/dev/test splits, an implicit-feedback factor
model, a popularity baseline, top-k recommendation lists and evaluation
metrics. Everything is expressed with DataFrames, Spark SQL functions, MLlib
and Structured Streaming so that the work is planned and distributed by Spark.

Subpackages:

- ``encore.sources``: typed readers for the input tables and the CSV export parser.
- ``encore.functions``: column expressions (seeded hashing, CSV fields, text keys).
- ``encore.operators``: DataFrame operators (cleaning, splitting, indexing,
  sampling, evaluation, models, top-k, sketches).
- ``encore.plans``: whole jobs over a data folder, one function per report.
- ``encore.streaming``: incremental jobs over the listen log.
"""

__version__ = "0.1.0"
