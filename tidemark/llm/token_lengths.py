"""Exact token counts for every context limit from one length histogram.

Documents are encoded once and aggregated by encoded length. Sums over the
histogram from its long end then answer, for any context limit, how many
tokens there are, how many survive truncation and which share of documents
fits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.pieces import ByteLevelTokenizer, PieceCache, pieces
from tidemark.llm.storage import stored

VOCABULARY = "byte_bpe_50k.json"


def encoded_lengths(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``length``, the number of tokens, for every row's whole text; 0 for null and empty texts.

    ``tokenizer_file`` is a tokenizer in JSON form, read once by the caller
    and sent to the tasks. By default it is a byte-level vocabulary in the
    folder that the environment variable ``TOKENIZER_DIR`` names. It must start
    a new token at every space that follows a word, as byte-level ones do.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteLevelTokenizer(vocabulary.value)
        words = PieceCache(tokenizer.piece_lengths)

        def length(text: str) -> int:
            if not text:
                return 0
            runs = pieces(text)
            first, *others = next(runs)
            return len(tokenizer.encode(first)) + sum(words.look_up(others)) + sum(sum(words.look_up(run)) for run in runs)

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([length(text.as_py()) for text in batch.column(0)], pa.int64())], ["length"])

    return docs.select(text_col).mapInArrow(encode, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals at every length that occurs, as a context limit.

    Per ``length``: ``n_docs`` of exactly this length; ``n_docs_longer``;
    ``n_tokens`` in documents up to this length; ``n_tokens_truncated``, all
    tokens left when every document is cut to this length; ``n_tokens_lost``
    by that cut; and ``quantile``, the share of documents that fit. There are
    few distinct lengths compared with documents, so one window sums them.
    Between two lengths, truncated totals grow by ``n_docs_longer`` a token.
    """
    counts = stored(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs")), "length_histogram")
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("length") * F.col("n_docs")
    totals = counts.agg(F.sum("n_docs").alias("all_docs"), F.sum(tokens).alias("all_tokens"))
    rows = counts.select(
        "length", "n_docs", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("n_docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_longer")).join(F.broadcast(totals))
    lost = F.col("_longer") - F.col("length") * F.col("n_docs_longer")
    return rows.select("length", "n_docs", "n_docs_longer", (F.col("all_tokens") - F.col("_longer")).alias("n_tokens"),
                       (F.col("all_tokens") - lost).alias("n_tokens_truncated"), lost.alias("n_tokens_lost"),
                       ((F.col("all_docs") - F.col("n_docs_longer")) / F.col("all_docs")).alias("quantile"))
