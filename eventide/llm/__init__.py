"""Operations for preparing language-model training text: scoring, deduplication,
decontamination, sharding, mixing, and filters for private data, secrets, toxicity,
web addresses and quality.

Every operation takes and returns DataFrames.  The ``*_query`` functions read a data
folder (``documents.parquet`` and so on) and return one row per document or page.
"""
