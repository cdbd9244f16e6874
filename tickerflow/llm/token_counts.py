"""Token counts of the sections of documents, by character offsets.

Counting the tokens of sections one by one would miscount, because a section's text is
tokenized differently on its own. Here each whole document is encoded once and its
tokens are joined to the sections by their character spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.common import corpus_table
from tickerflow.llm.encoding import encoder, tokenizer_file

#: Rows that are encoded at a time.
BLOCK = 500


def attribute_tokens(spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of tokens that fall to each section.

    ``spans`` has the (first, end) characters of the tokens in order. Section k covers
    the characters from ``bounds[k]`` up to ``bounds[k + 1]``; the sections follow each
    other without gaps. A token that crosses boundaries belongs to the section that
    holds most of its characters, to the earliest of several.
    """
    sections = len(bounds) - 1
    first = np.searchsorted(bounds, spans[:, 0], "right") - 1
    last = np.searchsorted(bounds, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
    owner = np.clip(first, 0, sections - 1)
    for i in np.flatnonzero(first != last):
        cuts = np.clip(bounds[first[i] : last[i] + 2], *spans[i])
        owner[i] = first[i] + int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=sections)


def line_bounds(text: str) -> np.ndarray:
    """Bounds of the lines of a text; each line holds the line feed that ends it."""
    lengths = [len(line) + 1 for line in text.split("\n")]
    lengths[-1] -= 1
    return np.append(0, np.cumsum(lengths))


def count_line_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, line, start, end, n_tokens) of every line of every text.

    Lines count from 0 and are split at line feeds; ``start`` and ``end`` are their
    characters, the line feed included. The counts of a document add up to its tokens.
    A NULL or empty text has one line without tokens. Repeated rows are all returned.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = encoder(tokenizer).spans
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.iloc[k : k + BLOCK]
                texts = [text or "" for text in part["text"]]
                bounds = [line_bounds(text) for text in texts]
                counts = [attribute_tokens(s, b) for s, b in zip(find(texts), bounds)]
                lines = [len(c) for c in counts]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].astype("Int64").repeat(lines).array,
                        "line": np.concatenate([np.arange(n) for n in lines]),
                        "start": np.concatenate([b[:-1] for b in bounds]),
                        "end": np.concatenate([b[1:] for b in bounds]),
                        "n_tokens": np.concatenate(counts),
                    }
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        counted, "doc_id long, line long, start long, end long, n_tokens long"
    )


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return count_line_tokens(corpus_table(spark, data_dir, "documents"), tokenizer_file())
