"""Preparation of text and vector corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to tables stored as Parquet. The rest of roastlab
does not depend on this subpackage.
"""
