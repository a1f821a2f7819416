"""Prepare text corpora for language-model training.

Each operator is a DataFrame function in its own module. ``jobs`` applies them to the tables in a
corpus folder. Nothing else in the library depends on this package.

A document table must have ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text has no words or lines, and stays null wherever text is returned.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are separate
  documents, ordered by text hash.
- Rows with the same id and text count as one document, and each row gets that document's result.
- Extra columns may have any name. They are passed through unchanged, unless an output column of
  the same name overwrites them.
- Texts are processed in full regardless of length, and empty input produces empty output.
"""
