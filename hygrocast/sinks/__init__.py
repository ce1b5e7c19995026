"""Writers: partitioned table overwrite, idempotent appends, JDBC."""
