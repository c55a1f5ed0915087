"""The reports, analyses, checks and loads, with job entry points taking ``(spark, source_dir)``."""
