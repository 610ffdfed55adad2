"""Operators for preparing text corpora to train language models: language detection,
exact and near deduplication, mixing, tokenization, training-order output, URL lists,
chat rendering, secret detection and vector search. Nothing outside this package
depends on it."""
