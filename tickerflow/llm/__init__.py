"""Preparing text corpora for language-model training: filtering, de-duplication,
scoring, mixing, tokenizing and packing, as Spark jobs over large document tables."""
