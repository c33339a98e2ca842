"""Preparing text corpora for language-model training: filters, near-duplicate detection,
decontamination, packing, token files, web archives and page text."""
