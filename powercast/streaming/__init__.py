"""Incremental maintenance: streamed grid readings and batched panel upserts."""
