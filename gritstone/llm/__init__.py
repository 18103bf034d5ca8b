"""Operations for preparing language-model training data from a table of documents.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them with production parameters to the
stored tables. Nothing else in the library imports this package.
"""
