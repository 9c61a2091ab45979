"""Named jobs: each reads the sensor tables under a base folder and runs operators.

Every job takes ``(spark, base_dir, **parameters)`` and returns a DataFrame
without running it, so callers decide whether to write, show or collect.
"""
