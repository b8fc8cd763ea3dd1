"""Prepare a text corpus for training a language model: filter, deduplicate, mix and encode it.

Each operator takes and returns DataFrames. `queries` applies them to a directory of tables, and
`corpus_pipeline.py` in the repository root chains five of them.
"""
