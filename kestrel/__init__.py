"""kestrel: table, stream and model jobs written on the Spark DataFrame API.

The package turns six everyday data workloads into Spark jobs:

* flight punctuality: monthly loads into a month-partitioned table, a
  standardized view, dashboard measures and a delay model;
* staff analytics: current-row joins, salary statistics, histograms and a
  relational-database migration;
* bike-share trips: projections, counts, string cleaning and a partitioned,
  clustered table with partition-pruned lookups;
* keyed message logs: routing, de-duplication and reassembly of chunked
  recordings, in batch and as a stateful stream;
* document uploads: notification decoding, word counts, extractive
  summaries, lexicon sentiment and gazetteer entities;
* labelled text and feature vectors: cleaning, stable splits, classifiers,
  evaluation and a small model registry.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (reusable DataFrame operators), ``plans`` (the
named jobs), ``streaming`` (Structured Streaming jobs) and ``ml`` (MLlib
training, scoring and evaluation).
"""

__version__ = "0.1.0"
