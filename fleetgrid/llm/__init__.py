"""Operators for preparing text corpora on Spark: quality scoring, exact and near
duplicate search, decontamination, licence and address screening, repeated
passages, tokenizing, token counts and token files.

Each module holds one operator with a general interface; ``queries`` applies
them with production settings to the tables of a folder.
"""
