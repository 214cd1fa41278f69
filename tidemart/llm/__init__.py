"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator, which takes and returns DataFrames, and the job
that applies it to its table in a folder of Parquet tables. Nothing outside this
package depends on it.
"""
