"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` binds
them to the tables of a data folder. Nothing else in ``roadcast`` imports this
package.
"""
