"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Operators read only the columns they need and return new DataFrames. Other input columns are ignored regardless of
name and are not passed through. Use ``columns.drop_rows_by_key`` or ``columns.keep_rows_by_key`` to filter the input
by an operator's result.
"""
