"""Preparing text for training language models: language and quality labels, secret
scans, deduplication of lines, documents and vectors, tokenizing, chat formatting,
packing into sequences, and nearest-neighbour search."""
