"""Jobs of ``(spark, root)`` that read landed tables and compose operators."""
