"""orderlens: order-fulfilment analytics on PySpark.

Subpackages:

* ``functions`` - Column -> Column building blocks (parsing, derived columns, rounding).
* ``operators`` - DataFrame -> DataFrame stages: cleaning, features, audits, reports, dashboard panels, model.
* ``sources`` - readers for the raw export and stored, atomically replaced datasets.
* ``plans`` - batch jobs, the restartable nightly chain, the incremental merge and ready-made queries.
* ``streaming`` - Structured Streaming jobs over the export as it arrives.
"""

__version__ = "0.1.0"
