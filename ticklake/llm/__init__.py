"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages)
as a ``DataFrame -> DataFrame`` function: mixing sources, token files,
sharding, removal of repeated lines and passages, near-duplicate groups,
URL filtering, secret scans, benchmark decontamination and quality rules.
``jobs`` has one ``(spark, tables_dir)`` entry per operator.
"""
