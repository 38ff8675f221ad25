"""sitescope: location analytics for choosing where to open a business, on Spark.

The package enriches zip codes with census income and population data, trains
an n-gram TF-IDF sentiment model on customer reviews, scores reviews in batch
and as a stream, combines sentiment, affordability, accessibility and
availability into ranked location scores, and answers location searches by zip
code and category, one at a time or in bulk.

Layout:

* ``sources``   -- table readers with declared schemas, feed parsing, JDBC,
                   merged tables and model storage.
* ``functions`` -- Column-level helpers (text cleaning, number parsing,
                   search patterns, great-circle distance, message decoding).
* ``operators`` -- DataFrame-to-DataFrame transforms, one module per domain.
* ``plans``     -- whole queries over a folder of input tables, and the
                   runnable batch jobs.
* ``streaming`` -- Structured Streaming jobs over the review message topic.
"""

__version__ = "0.1.0"
