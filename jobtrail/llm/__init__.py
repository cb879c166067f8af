"""Text corpus preparation for language-model training: cleaning, deduplication, scoring and tokenization.

Operators take a DataFrame and the names of the columns they need. Those that report on documents return
`doc_id` and their own output columns; those that filter or rewrite documents return the input columns.
In both cases, other input columns may have any name. Nothing else in jobtrail depends on this package.
"""
