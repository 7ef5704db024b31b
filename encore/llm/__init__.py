"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface; ``reports`` applies
them to the tables of a data folder. Nothing else in the library needs this
package.
"""
