"""tripwire: supervised anomaly detection on numeric record feeds, built on Spark.

The library ingests comma-packed records from a message topic or from landed
CSV files, cleans them into a typed case table, profiles that table, trains a
cross-validated decision tree and a data-parallel LSTM classifier, evaluates
model scores and routes scored records to anomaly and normal topics, in batch
or with Structured Streaming.

Layout:
  sources    reading tables, topics, landed files; writing CSV and topic outputs
  functions  column expressions shared by operators (keyed draws, number text)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs that read a folder of tables and return a result
  streaming  Structured Streaming jobs with checkpoints and restart safety
"""

__version__ = "0.1.0"
