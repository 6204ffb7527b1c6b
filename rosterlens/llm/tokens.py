"""Text tokenization with a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rosterlens.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    returns_memory,
)
from rosterlens.llm.corpus import select_texts

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 6 << 20

# Texts are always split at the space in this string, so no word contains it and it is safe as a delimiter.
_WORD_SEPARATOR = "< >"

# tiktoken can take quadratic time or overflow its stack on longer runs without a space.
_LONG_WORD_THRESHOLD = 512


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int | None = None,
    max_length: int | None = None,
    dtype: str = "<u4",
    special_tokens: bool = True,
) -> DataFrame:
    """Encode each text as ``tokenizers`` does without adding special tokens, then append ``end_id`` if given.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the piece's token offset in the document), ``length`` and
    ``ids`` (the raw bytes of a ``dtype`` array). Each document, even an empty one, yields one piece unless it exceeds
    ``max_length`` tokens, in which case every piece but the first has exactly that many. If ``special_tokens`` is
    false, special token strings in the input are encoded as plain text. Only the driver needs the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    vocabulary = _Vocabulary(tokenizer_json, special_tokens)
    if max(vocabulary.size - 1, end_id or 0) > np.iinfo(dtype).max:
        raise ValueError(f"the token ids don't fit into {dtype}")

    @returns_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            ids, offsets = _encode_texts(block["text"], vocabulary, np.dtype(dtype))
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield _split_into_pieces(
                block["doc_id"], ids, np.diff(offsets), max_length or len(ids) + 1
            )

    return select_texts(docs_df).mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Vocabulary:
    """A ``tokenizers`` definition and its conversion for tiktoken, which is several times faster."""

    def __init__(self, tokenizer_json: str, special_tokens: bool):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_supported:
            raise ValueError(
                "the tokenizer must be byte-level BPE without a normalizer or a prefix space"
            )
        # The file stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
        unprintable_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable_bytes, 256))
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.definition = tokenizer_json
        self.special = added_tokens if special_tokens else {}
        self.ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self.size = max([*self.ranks.values(), *added_tokens.values()]) + 1

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the concatenated token ids and per-word offsets."""
        special_tokens = {**self.special, _WORD_SEPARATOR: self.size}
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )
        joined = _WORD_SEPARATOR.join(
            [word if len(word) <= _LONG_WORD_THRESHOLD else "" for word in words] + [""]
        )
        delimited_ids = encoding.encode_to_numpy(joined, allowed_special="all")
        ids, lengths = (
            delimited_ids[delimited_ids != self.size],
            np.diff(np.flatnonzero(delimited_ids == self.size), prepend=-1) - 1,
        )

        if long_indices := [
            i for i, word in enumerate(words) if len(word) > _LONG_WORD_THRESHOLD
        ]:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = not self.special
            long_word_ids = [
                np.array(
                    tokenizer.encode(words[i], add_special_tokens=False).ids, ids.dtype
                )
                for i in long_indices
            ]
            insert_offsets = lengths_to_offsets(lengths)[long_indices]
            lengths[long_indices] = [len(word_ids) for word_ids in long_word_ids]
            ids = np.insert(
                ids,
                np.repeat(insert_offsets, lengths[long_indices]),
                np.concatenate(long_word_ids),
            )
        return ids, lengths_to_offsets(lengths)


def _encode_texts(
    texts: pa.Array, vocabulary: _Vocabulary, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, encoding each distinct word only once.

    Texts are split into words before each space adjacent to printable ASCII, since no token crosses that boundary.
    """
    data, offsets = flatten(texts)
    if not len(data):
        return np.empty(0, dtype), offsets
    is_printable = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 32) & (is_printable[:-2] | is_printable[2:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = to_binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = vocabulary.encode_words(
        words.dictionary.cast(pa.string()).to_numpy(False).tolist()
    )
    id_bytes, byte_offsets = flatten(
        to_binary_array(ids.astype(dtype), id_offsets).take(words.indices)
    )
    return (
        id_bytes.view(dtype),
        byte_offsets[np.searchsorted(boundaries, offsets)] // dtype.itemsize,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = np.maximum(-(-lengths // max_length), 1)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * max_length
    start = np.maximum(end - max_length, 0)
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        to_binary_array(ids, lengths_to_offsets(end - start)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
