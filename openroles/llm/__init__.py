"""Preparing text corpora for language-model training: quality, duplicates, languages, licences and tokens.

Each module holds one operator that takes DataFrames and returns a DataFrame.
``openroles.llm.queries`` applies them to a folder of stored tables, and
``corpus_pipeline`` chains several of them.
"""
