"""Road-crash record analytics on Apache Spark.

The package loads the six tables of a state crash-report export (persons,
units, charges, licence endorsements, licence restrictions and property
damage notes), removes exact repeated rows, and answers questions about
fatalities, injuries, alcohol, speeding and insured damage.

Layout:

* ``sources``   -- table schemas, Parquet and CSV readers, manifest loading
* ``functions`` -- column expressions (predicates, text normalisation, bands)
* ``operators`` -- reusable DataFrame operators (ranking, joins, dedup,
  incremental tables, graph components, sketches)
* ``plans``     -- the analyses and reports built from those operators, and
  one job per query taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the cleaning and counts
"""

__version__ = "0.1.0"
