"""Preparing text corpora for language-model training.

Deduplication, filtering, mixing, tokenising and packing of document tables. Operators take and
return DataFrames; :mod:`cinerank.llm.jobs` applies them to a folder of tables. Rules that hold for
every operator: columns it does not name are carried along, except that a column with the name of
one of its results is replaced; null texts count as empty; an empty table gives an empty result.
"""
