"""starforge: star-rating prediction for a local-business review platform, built on Spark.

The package reads reviewer, business, activity and rating tables, derives
business and reviewer features with native DataFrame expressions, fits and
applies gradient-boosted regression trees with Spark MLlib, and reports the
prediction error.  Every step is a Spark job over whole tables; only bounded
results (a ten-token vocabulary, three fill values, metrics, the fitted
trees) ever reach the Spark driver.

Layout:

* ``sources``   - declared schemas, readers, ingest jobs and sinks
* ``functions`` - Column builders (attribute flags, hours parsing, tokens)
* ``operators`` - DataFrame-to-DataFrame building blocks (counts, fills,
  vocabularies, profiles, metrics, joins)
* ``plans``     - the named jobs over a folder of tables, the feature tables,
  the model and its tuning
* ``streaming`` - Structured Streaming versions of ingestion, counting,
  profiling and scoring
"""

__version__ = "0.2.0"
