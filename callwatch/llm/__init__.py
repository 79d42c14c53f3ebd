"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames and the job that applies it to the stored
tables: language identification, private-data surrogates, secret scans, benchmark
decontamination, duplicate passages (sampled suffix index and content-defined chunks), near
duplicates of texts and of embeddings, URL filters, source mixing, dataset manifests, quality
scores and token alignment.
"""
