"""Operators that turn crawled text into language-model training data.

Each module holds one operator with its own general interface;
``sigtally.llm.jobs`` applies them to the tables of a folder.
"""
