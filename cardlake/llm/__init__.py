"""Text preprocessing for language model training: filtering, deduplication, privacy and encoding.

A documents table has at least ``doc_id`` and ``text``. Per-document operators are column functions;
corpus-level operators take and return DataFrames. Nothing else in the library depends on this
package.
"""
