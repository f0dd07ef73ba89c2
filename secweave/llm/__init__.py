"""Text corpus preprocessing for language model training. No other part of the library depends on this package.

Documents are rows with an integer `doc_id` and a `text` column. Throughout the package, texts are never
truncated, null text is treated as empty, empty input produces empty output, other columns pass through
unchanged, and output columns overwrite input columns of the same name.
"""
