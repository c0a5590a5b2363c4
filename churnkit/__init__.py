"""churnkit: customer-attrition data preparation, training, evaluation and
batch scoring on Spark DataFrames and Spark ML.

The library is organised by what the code does:

* ``churnkit.spec``        column roles of the customer table and the defaults
* ``churnkit.functions``   column expressions (cleaning, parsing, keyed sampling, CSV fields)
* ``churnkit.sources``     readers and writers (collection, CSV snapshots, inbox files, model store)
* ``churnkit.operators``   DataFrame-in / DataFrame-out building blocks
* ``churnkit.plans``       end-to-end jobs that take ``(spark, data_dir)``
* ``churnkit.streaming``   Structured Streaming forms of ingestion and scoring
"""

__version__ = "0.1.0"
