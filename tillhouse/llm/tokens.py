"""Exact token counting, with large documents split into overlapping chunks and tokenized in parallel.

Tokens near a chunk's edges are unreliable because the surrounding context is missing. Adjacent chunks are therefore
merged at an anchor: a token in the overlap that both chunks produce at the same offsets, and from which the right-hand
chunk's tokenization is guaranteed to be correct.

- SentencePiece BPE applies merges across the whole text. A token sequence is the text's encoding if and only if every
  adjacent pair is the encoding of that pair's own text. After joining two chunks at a shared token, every pair comes
  from one of the chunks, so every shared token is an anchor.
- A Hugging Face ``tokenizers`` model pre-tokenizes the text into words, left to right with no lookbehind, and encodes
  each word independently. Its anchors are the tokens that start a word in both chunks.
"""

import os
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import map_slices, slice_batches
from tillhouse.llm.corpus import read_corpus_table, text_digest, select_texts
from tillhouse.operators.joins import skew_aware_join, semi_join
from tillhouse.session import materialize
from tillhouse.sources.tables import ensure_min_parallelism

CONTEXT_TOKENS = 4096

# Anchors are at least half an overlap from the chunk's edge, and that margin must fit any special token string.
_MIN_OVERLAP = 64
_OVERLAP_GROWTH_FACTOR = 8
_ANCHOR_ARROW_TYPE = pa.struct([("token", pa.string()), ("preceding", pa.int64())])
_ANCHORS_SPARK_TYPE = "array<struct<token: string, preceding: long>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row. Counts match tokenizing the whole text at once.

    ``tokenizer_path`` points to a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json`` file, which only needs to
    exist on the driver. No special tokens are added, and truncation and padding are disabled.

    Texts larger than ``chunk_size`` bytes are split into chunks of ``chunk_size`` characters, extended by ``overlap``
    on both sides. If adjacent chunks share no anchor, as in a long run of one letter, the text is retried with a larger
    overlap until the chunks align or it fits in one chunk. Duplicate long texts are tokenized only once.

    Each row is counted independently, regardless of its id. An empty text has zero tokens.
    """
    if overlap < _MIN_OVERLAP:
        raise ValueError(f"overlap must be at least {_MIN_OVERLAP}")
    model = _Model.read(docs.sparkSession, Path(tokenizer_path))
    rows = select_texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    short_docs = rows.filter(F.col("n_bytes") <= chunk_size)
    long_docs = rows.filter(F.col("n_bytes") > chunk_size).withColumn(
        "digest", text_digest()
    )

    pending_docs, aligned_counts = long_docs, []
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _tokenize_chunks(
                    pending_docs, model, max(chunk_size, 2 * overlap), overlap
                )
            ),
            "tokens",
        )
        aligned_counts.append(counts.filter("n_tokens IS NOT NULL"))
        unaligned = counts.filter("n_tokens IS NULL")
        if unaligned.isEmpty():
            break
        pending_docs = semi_join(long_docs, unaligned, "digest")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR

    long_doc_counts = skew_aware_join(
        long_docs.drop("text"), reduce(DataFrame.union, aligned_counts), ["digest"]
    ).drop("digest")
    return short_docs.mapInArrow(
        model.count, "doc_id long, n_bytes long, n_tokens long"
    ).unionByName(long_doc_counts)


def _tokenize_chunks(
    docs: DataFrame, model: "_Model", chunk_size: int, overlap: int
) -> DataFrame:
    """Split each distinct text into chunks and return each chunk's token count and the anchors at both boundaries."""

    def split_into_chunks(batch: pa.RecordBatch) -> dict:
        chunks = [
            (
                digest,
                boundary,
                text[max(0, boundary - overlap) : boundary + chunk_size + overlap],
            )
            for digest, text in zip(
                batch["digest"].to_pylist(), batch["text"].to_pylist()
            )
            for boundary in range(0, max(1, len(text) - overlap), chunk_size)
        ]
        return dict(zip(("digest", "seam", "text"), map(list, zip(*chunks))))

    def tokenize_batches(batches):
        tokenizer = model.load()
        for batch in slice_batches(batches):
            counts, head_anchors, tail_anchors = [], [], []
            for boundary, text in zip(
                batch["seam"].to_pylist(), batch["text"].to_pylist()
            ):
                count, anchors = tokenizer.anchors(text)
                counts.append(count)
                head_anchors.append(
                    _get_boundary_anchors(anchors, min(boundary, overlap), overlap // 2)
                )
                tail_anchors.append(
                    _get_boundary_anchors(
                        anchors, min(boundary, overlap) + chunk_size, overlap // 2
                    )
                )
            anchor_columns = {
                "head": pa.array(head_anchors, pa.list_(_ANCHOR_ARROW_TYPE)),
                "tail": pa.array(tail_anchors, pa.list_(_ANCHOR_ARROW_TYPE)),
            }
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "seam": batch["seam"],
                    "count": counts,
                    **anchor_columns,
                }
            )

    chunks = map_slices(
        docs.select("digest", "text"),
        split_into_chunks,
        "digest binary, seam long, text string",
    ).distinct()
    return chunks.mapInArrow(
        tokenize_batches,
        f"digest binary, seam long, count long, head {_ANCHORS_SPARK_TYPE}, tail {_ANCHORS_SPARK_TYPE}",
    )


def _get_boundary_anchors(
    anchors: list[tuple], boundary: int, radius: int
) -> list[tuple[str, int]]:
    """Return a (key, token index) pair for each anchor within ``radius`` of a chunk boundary.

    The key combines the token id with its offsets relative to the boundary.
    """
    min_offset = boundary - radius
    max_offset = boundary + radius
    return [
        (f"{token_id}@{start - boundary}:{end - boundary}", index)
        for index, token_id, (start, end) in anchors
        if min_offset <= start < end <= max_offset
    ]


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts into ``n_tokens`` per text, or null if any two adjacent chunks share no anchor."""
    next_head = F.lead("head").over(Window.partitionBy("digest").orderBy("seam"))
    boundaries = chunks.withColumn("following", next_head)
    boundaries = boundaries.withColumn(
        "anchor", F.get(F.array_intersect("tail.token", "following.token"), 0)
    )

    def get_anchor_index(anchors_column: str):
        return F.get(
            F.filter(anchors_column, lambda anchor: anchor["token"] == F.col("anchor")),
            0,
        )["preceding"]

    net_tokens = F.when(F.col("following").isNull(), F.col("count")).otherwise(
        get_anchor_index("tail") - get_anchor_index("following")
    )
    return boundaries.groupBy("digest").agg(
        F.when(F.count(net_tokens) == F.count("*"), F.sum(net_tokens)).alias("n_tokens")
    )


class _SentencePieceTokenizer:
    def __init__(self, model_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_bytes)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def anchors(self, text: str) -> tuple[int, list[tuple]]:
        """Return the token count and the (index, token id, offsets) of each candidate anchor."""
        encoded = self._processor.encode_as_offset_mapping(text)
        count = len(encoded["ids"])
        return count, list(zip(range(count), encoded["ids"], encoded["offsets"]))


class _HuggingFaceTokenizer:
    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def anchors(self, text: str) -> tuple[int, list[tuple]]:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        tokens = zip(range(len(encoded)), encoded.ids, encoded.offsets)
        word_ids = encoded.word_ids
        return len(encoded), [
            token
            for token, word_id, prev_word_id in zip(tokens, word_ids, [None, *word_ids])
            if word_id != prev_word_id
        ]


_TOKENIZERS_BY_EXTENSION = {
    ".model": _SentencePieceTokenizer,
    ".json": _HuggingFaceTokenizer,
}


@dataclass(frozen=True)
class _Model:
    """A serialized tokenizer that is broadcast to the executors and loaded in each task."""

    library: type
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: Path) -> "_Model":
        if path.suffix not in _TOKENIZERS_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in one of {', '.join(_TOKENIZERS_BY_EXTENSION)}, unlike {path}"
            )
        return cls(
            _TOKENIZERS_BY_EXTENSION[path.suffix],
            spark.sparkContext.broadcast(path.read_bytes()),
        )

    def load(self) -> _SentencePieceTokenizer | _HuggingFaceTokenizer:
        return self.library(self.content.value)

    def count(self, batches):
        tokenizer = self.load()
        for batch in slice_batches(batches):
            counts = pa.array(
                map(tokenizer.count, batch["text"].to_pylist()), pa.int64()
            )
            yield batch.select(["doc_id", "n_bytes"]).append_column("n_tokens", counts)


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context window.

    The tokenizer defaults to ``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    counts = count_tokens(
        ensure_min_parallelism(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        ),
        tokenizer_path,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
