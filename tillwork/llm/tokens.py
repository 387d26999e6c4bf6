"""Tokenize documents into sequences using a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.chunks import decoded, apply_text_udf

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_WORD_END = re.compile(r"(?<=\S) ")
_SEGMENT_CHARS = 100_000


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a token rank file, by default from the ``TOKENIZER_DIR`` directory.

    The end-of-text token gets the ID after the highest rank. The file is read only on the driver.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    lines = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        vocab_path.name,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    max_length: int = 2048,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append end-of-text, and split into sequences of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``token_start`` and ``n_tokens``, plus ``tokens`` if
    ``with_ids`` is set. Nothing is truncated. Null or empty text yields only the end-of-text token,
    and duplicate rows produce duplicate sequences.
    """

    def generate_sequences(text: bytes) -> Iterator[tuple]:
        encoded_segments = [
            tokenizer.encode_ordinary(segment)
            for segment in _split_segments(decoded(text))
        ]
        encoded_segments.append([tokenizer.eot_token])
        token_count = sum(map(len, encoded_segments))
        token_ids = (
            np.concatenate(encoded_segments).astype(np.int32) if with_ids else None
        )
        for sequence_index, start in enumerate(range(0, token_count, max_length)):
            end = min(start + max_length, token_count)
            yield sequence_index, start, end - start, (
                token_ids[start:end] if with_ids else None
            )

    tokenized = apply_text_udf(
        lambda texts: [list(generate_sequences(text)) for text in texts],
        "array<struct<piece: int, token_start: long, n_tokens: int, tokens: array<int>>>",
    )
    sequences = docs.select("doc_id", tokenized.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )
    return sequences if with_ids else sequences.drop("tokens")


def _split_segments(text: str) -> Iterator[str]:
    """Split long text so that huge whitespace runs do not overflow the tokenizer's regex.

    No token spans the end of a word, so splitting there does not affect tokenization. A hard split
    is used only when no word end is found within a window of ``_SEGMENT_CHARS`` characters.
    """
    start = 0
    while start < len(text):
        limit = start + 2 * _SEGMENT_CHARS
        word_end = _WORD_END.search(text, start + _SEGMENT_CHARS, limit)
        end = word_end.start() if word_end else limit
        yield text[start:end]
        start = end
