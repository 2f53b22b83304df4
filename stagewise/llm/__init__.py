"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. They read no other column
unless documented, so additional columns may have any name. Null text is treated as empty, invalid UTF-8 bytes
are treated as U+FFFD, and an empty input returns an empty result with the usual schema.
"""
