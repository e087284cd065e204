"""Training-data preparation: deduplication, filtering, scoring, formatting and packing of text corpora."""
