"""Training-data operators: search, deduplication, mixing, language, secrets, chat and binary formats."""
