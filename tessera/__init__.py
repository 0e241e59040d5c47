"""tessera: share reports, code extraction and cell cleanup on Spark DataFrames.

The package is organised the way a Spark job is read:

* ``tessera.sources``   - declared schemas, readers and writers for the input tables
                          and the tables the jobs produce.
* ``tessera.functions`` - column expressions (placeholder blanking, answer
                          normalisation, half-even rounding, seeded uniforms,
                          percent labels, extraction patterns).
* ``tessera.operators`` - DataFrame -> DataFrame building blocks (cell replacement,
                          pattern extraction, dimension grids, matrices, shares,
                          cumulative bands, latest-row-per-key).
* ``tessera.plans``     - the named reports and load jobs over the parts-sourcing
                          tables, each a function of ``(spark, data_dir)``.
* ``tessera.streaming`` - Structured Streaming versions of the load and report jobs.

Everything runs as built-in Spark expressions, with two exceptions, both Arrow-batched
``mapInArrow`` steps inside each task of a stream.  Resent copies are dropped before a
keyed de-duplication (see ``tessera.operators.copies``), because a streaming
``dropDuplicates`` has no map-side combine of its own.  Quotes and texts are gathered
into sorted blocks before they are joined (see ``tessera.operators.gather``), because a
stream cannot be sorted or grouped there.
"""

__version__ = "0.6.0"
