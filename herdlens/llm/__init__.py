"""Preparation of text corpora for language-model training: filters, deduplication,
decontamination, personal-data search, chat formatting and tokenisation."""
