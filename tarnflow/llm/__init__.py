"""Preparation of text corpora for language-model training: duplicates, quality,
language, mixing and tokenization, each as a Spark job over a documents table
(doc_id, text, lang, source, n_chars)."""
