"""Relational operators reused by the models: keyed upsert replay, checks, ranking."""
