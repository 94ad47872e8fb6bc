"""Jobs that prepare text for language-model training.

Each module holds one operator with a general interface and a job function
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
Nothing else in the library imports this package.
"""
