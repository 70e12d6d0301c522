"""Operators that prepare a text corpus for language model training.

Each module implements one DataFrame-to-DataFrame operator. `queries` applies them to a directory of
tables, and `corpus_pipeline.py` chains five of them. Nothing else in the library imports this
package.
"""
