"""Operators that turn a raw document corpus into training data: quality, language, deduplication,
decontamination, mixing, sharding, search, chat formatting and token counts."""
