"""Operators that prepare training corpora: near-duplicate detection,
classifiers, tokenisation, personal data, web archives and source mixing."""
