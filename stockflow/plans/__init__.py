"""End-to-end jobs: each reads a folder of tables, runs operators and, where
the job calls for it, writes its outputs.  Every job takes ``(spark, root)``."""
