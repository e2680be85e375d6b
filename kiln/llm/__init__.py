"""Operators for preparing large text corpora: near-duplicate and repeated-text
removal, quality, toxicity and language scoring, decontamination, tokenisation,
web archives, URL filtering and main-text extraction."""
