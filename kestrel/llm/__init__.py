"""Training-data operators for language models: one module per operator.

Each module holds a general operator over DataFrames and, at its end, a job
``(spark, tables_folder) -> DataFrame`` that applies it to its whole table.
"""
