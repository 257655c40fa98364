"""End-to-end jobs. Each job takes a SparkSession and the folder holding the
Parquet tables (``incidents.parquet``, ``requests.parquet``, ...) and returns
the result DataFrame; nothing runs until the caller acts on it, except the
small fitted lookups a job needs to build its plan."""
