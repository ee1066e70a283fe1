"""Named jobs over a folder of tables, the feature tables and the model.

Every job function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
