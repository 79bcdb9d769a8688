"""ledgerline: Spark DataFrame jobs for financial-text datasets.

The package prepares, audits and scores the data around financial language
models: corpus ingest and masked-LM blocks, labelled sentence splits, token
tagging examples, evidence retrieval over report tables, program arithmetic
over those tables, Spark ML baselines and experiment analysis.

Layout:
    sources    readers of the raw tables and files, and dataset writers
    functions  Column-level helpers (seeded hashing, number parsing, text rules)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs taking (spark, tables_dir) that read the raw tables
    streaming  Structured Streaming jobs with restartable checkpoints
"""

__version__ = "0.1.0"
