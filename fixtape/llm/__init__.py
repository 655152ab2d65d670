"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames, with its own interface and outputs;
``queries`` applies them to the stored tables. Nothing outside this subpackage
imports it.
"""
