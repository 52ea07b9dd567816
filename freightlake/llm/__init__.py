"""Operators that prepare text corpora, vectors and chats for training language models."""
