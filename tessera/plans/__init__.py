"""Named jobs of ``(spark, table_dir)`` that run the analyses with their default parameters."""
