"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenization.

Operators take and return DataFrames. Row-level operators pass all other columns through, overwriting any
input column that has the same name as an output column. Invalid UTF-8 bytes are decoded as U+FFFD.
``queries`` applies each operator to a directory of tables.
"""
