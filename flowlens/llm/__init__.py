"""Jobs that prepare text corpora for language-model training.

Every module holds one operator with its general interface and a thin query function taking
``(spark, tables_dir)`` that applies it to a whole table.
"""
