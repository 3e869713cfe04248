"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames keyed by ``doc_id``.  Work inside
tasks runs over Arrow batches with numpy where Spark has no expression for it;
Spark partitions and shuffles the rows.  Nothing outside this subpackage
imports it.
"""
