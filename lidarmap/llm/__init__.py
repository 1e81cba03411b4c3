"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` holds the jobs that apply them to the tables of a folder.
"""
