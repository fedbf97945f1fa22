"""Output sinks: Parquet tables, the rollup store and the serving database."""
