"""Reading and writing tables: Parquet, JSON, CSV, JDBC, the table store and the catalog."""
