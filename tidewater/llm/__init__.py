"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and works on whole texts.
A null text is treated as an empty one, and other columns of the input are never needed.
"""
