"""Embedding, chat and layout models: built-in implementations and clients for hosted endpoints."""
