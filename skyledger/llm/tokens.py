"""Tokenize documents into chunks of token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import (
    Batches,
    array_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    chunk_text_batches,
)
from skyledger.llm.frames import use_small_batches, utf8_bytes

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORD_CACHE_SIZE = 160_000
_MAX_PLAIN_WORD_LENGTH = 64
# Pre-tokenization regex for byte-level BPE. No token spans two matches.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# `tiktoken` and `tokenizers` may use different Unicode versions, but agree on Latin, Greek and
# Cyrillic.
_OTHER_SCRIPTS = r"[^\x00-\u04ff]"
_PUNCTUATION = ".,"
# All possible final bytes of a UTF-8 whitespace character.
_WHITESPACE_LAST_BYTES = [
    *range(0x21),
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of at most `max_length` ids.

    Returns doc_id, start (the chunk's token offset in the document), length, doc_tokens and ids
    (little-endian uint32). Null or empty text yields only `eos_id`. Duplicate rows each produce
    their own chunks, and other columns are ignored. Only the driver reads the tokenizer file.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in chunk_text_batches(batches):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_length)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = concat_ranges(0, chunk_counts) * max_length
            length = np.minimum(token_counts[row_idx] - start, max_length)
            chunks = array_from_bytes(ids, lengths_to_offsets(length) * ID_BYTES).cast(
                pa.binary()
            )
            columns = [
                batch["doc_id"].take(row_idx),
                start,
                length,
                token_counts[row_idx],
                chunks,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    return texts.mapInArrow(tokenize, _PIECES_SCHEMA)


class Encoder:
    """Batch encoder that matches the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across words, so each distinct word is encoded once and cached.
    Short words in alphabetic scripts use `tiktoken` with the same vocabulary, which is much
    faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._by_rank = _to_tiktoken_encoding(config)
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._unusual = re.compile("|".join([_OTHER_SCRIPTS, *added_token_patterns]))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text's ids."""
        data, text_offsets = flatten_to_bytes(texts)
        word_offsets = (
            _word_boundaries(data, text_offsets) if self._by_rank else text_offsets
        )
        words = array_from_bytes(data, word_offsets).dictionary_encode()
        if not self._by_rank or len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        get_cached = self._known.get
        encoded = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_numpy(False)
        ]
        ids, id_offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        is_short = len(word) <= _MAX_PLAIN_WORD_LENGTH
        if self._by_rank and is_short and not self._unusual.search(text):
            ids = self._by_rank.encode_ordinary(text)
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if is_short:
            self._known[word] = packed_ids
        return packed_ids


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: where whitespace starts, or "." or "," follows a-z."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = np.logical_or.reduce(
        [next_bytes == ord(char) for char in _PUNCTUATION]
    )
    is_boundary[1:-1] = (
        is_punctuation & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    )
    spaces = np.flatnonzero(next_bytes == ord(" "))
    is_boundary[spaces + 1] = np.isin(
        np.arange(256), _WHITESPACE_LAST_BYTES, invert=True
    )[prev_bytes[spaces]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert plain byte-level BPE with ids in merge order to `tiktoken`; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or not all(map(_stays_in_one_word, config["added_tokens"]))
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None
    # The vocabulary stores printable Latin-1 bytes as is and maps the rest to U+0100 and up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    ranks = {
        key.translate(byte_decoder).encode("latin-1"): rank
        for key, rank in model["vocab"].items()
    }
    return tiktoken.Encoding(
        "words", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _stays_in_one_word(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and not set(token["content"]) & {" ", *_PUNCTUATION}
