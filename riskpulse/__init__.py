"""riskpulse: transaction risk scoring and patient threshold alerting on Apache Spark.

Two workloads share one set of conventions:

* Transactions (batch): typed staging rows, engineered account features, a
  rule-based fraud score and label, a random forest and an isolation forest,
  published as curated tables and dashboard aggregates.
* Vitals (streaming): keyed JSON readings decoded from a message feed, rated
  against changing per-patient thresholds, with one current alert document
  kept per patient.

Everything is expressed with the DataFrame API, Structured Streaming and MLlib;
Python only touches rows where the isolation forest needs numpy.
"""

__version__ = "0.1.0"
