"""Tokenization and token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import decode_texts, map_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The first id after the default vocabulary, conventionally used to mark the end of a document.
END_OF_TEXT = 50256

# The default vocabulary's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer overflows its stack on very long runs, so texts are split into bounded chunks. Each
# ends at a word boundary, which no token crosses, unless there is none within 8,192 characters.
_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{0,8191}\S(?=[ \n])|.{8192}", re.DOTALL)


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a tiktoken file, by default `DEFAULT_VOCABULARY` in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidSettingError("name a vocabulary file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _tokenize(
    text: Column,
    vocabulary_path: str | None,
    combine: Callable[[Iterator[list[int]]], object],
    result_type: pa.DataType,
) -> Column:
    """Tokenize each text in chunks and `combine` them. Executors do not need the vocabulary file."""
    ranks = read_vocabulary(vocabulary_path)

    def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

        def encode_slice(texts: pa.Array) -> pa.Array:
            chunked_texts = map(_CHUNK_PATTERN.findall, decode_texts(texts))
            return pa.array(
                [combine(map(encode, chunks)) for chunks in chunked_texts], result_type
            )

        return (map_slices(texts, encode_slice) for texts in batches)

    return F.arrow_udf(encode_all, from_arrow_type(result_type))(text)


def token_count(text: Column, vocabulary_path: str | None = None) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    return _tokenize(
        text, vocabulary_path, lambda chunks: sum(map(len, chunks)), pa.int64()
    )


def token_ids(text: Column, vocabulary_path: str | None = None) -> Column:
    """Return the token ids of the full text, or an empty array for null."""
    ids_type = pa.list_(pa.int32())
    return _tokenize(
        text,
        vocabulary_path,
        lambda chunks: list(chain.from_iterable(chunks)),
        ids_type,
    )
