"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the corpus tables of a folder.
"""
