"""Prepare a text corpus for LLM training: scan, filter, deduplicate, mix and tokenize.

Document operators read only `doc_id` and `text`, so extra input columns cannot cause name
collisions. Null text is treated as empty, and empty input produces empty output. Texts are always
read in full, so each document must fit in a task's memory.

Nothing else in the library depends on this package.
"""
