"""Output sinks: Parquet directories written by Spark and published through atomic commits."""
