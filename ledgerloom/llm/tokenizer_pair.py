"""Encode texts with two tokenizers whose outputs decode to the same bytes."""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.batches import to_list_array, iter_chunk_slices
from ledgerloom.llm.frames import (
    extract_fields,
    limit_arrow_batches,
    sanitize_text,
    with_derived_columns,
)
from ledgerloom.llm.sentence_pieces import DEFAULT_MODEL
from ledgerloom.llm.token_counts import SPLIT_PATTERN
from ledgerloom.llm.vocabularies import read_vocabulary

DEFAULT_BYTE_BPE = "byte_bpe_50k.json"

# Byte-level BPE maps these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "\u2581"
_SPACE_BETWEEN_WORDS = re.compile(" (?<=[^ ] )(?=.)", re.DOTALL)
_WORD_CACHE_SIZE = 1 << 17

Encode = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with id-to-bytes tables."""

    encoders: Broadcast[tuple[tiktoken.Encoding, SentencePieceProcessor]]
    spellings: Broadcast[tuple[pa.BinaryArray, pa.BinaryArray]]

    @classmethod
    def load(
        cls, spark: SparkSession, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load A from a `tokenizers` JSON file and B from a SentencePiece model file."""
        ranks = _get_byte_ranks(json.loads(read_vocabulary(a_path, DEFAULT_BYTE_BPE)))
        a = tiktoken.Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        b = SentencePieceProcessor(model_proto=read_vocabulary(b_path, DEFAULT_MODEL))
        id_to_token = {rank: token for token, rank in ranks.items()}
        token_bytes = (
            pa.array(
                [
                    id_to_token.get(token_id, b"")
                    for token_id in range(max(id_to_token) + 1)
                ]
            ),
            pa.array(
                [_get_piece_bytes(b, token_id) for token_id in range(b.vocab_size())]
            ),
        )
        return cls(
            spark.sparkContext.broadcast((a, b)),
            spark.sparkContext.broadcast(token_bytes),
        )

    def token_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of each token in A and in B, indexed by token id."""
        return tuple(
            pc.binary_length(tokens).to_numpy() for tokens in self.spellings.value
        )


def encode_with_pair(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add `a_packed` and `b_packed` to `docs`. Both decode to the text with a leading space.

    Token ids are packed as binary, which Spark stores and reads with far less memory than arrays.

    Special token strings are treated as plain text. Both columns are empty if the text is null or
    empty, or if either tokenizer fails to round-trip it (e.g. B on a literal U+2581). Texts are
    never truncated or shuffled. All rows are preserved, including duplicates, and empty input gives
    an empty result. Added columns overwrite input columns of the same name; all others pass through.
    """
    limit_arrow_batches(docs.sparkSession)
    encoders = pair.encoders
    token_bytes = pair.spellings

    @F.arrow_udf("a_packed binary, b_packed binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        a, b = encoders.value
        encode_b = _make_piece_encoder(b, token_bytes.value[1])
        for texts in batches:
            for rows in iter_chunk_slices(texts):
                yield _encode(
                    texts[rows].to_pylist(),
                    a.encode_to_numpy,
                    encode_b,
                    token_bytes.value,
                )

    return with_derived_columns(
        docs, encode(sanitize_text()), extract_fields("a_packed", "b_packed")
    )


def unpacked(
    packed: pa.BinaryArray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack token ids into a flat array, and return it with the offsets that delimit each text."""
    dtype = np.min_scalar_type(vocabulary_size)
    buffers = packed.fill_null(b"").to_pylist()
    return (
        np.frombuffer(b"".join(buffers), dtype),
        np.cumsum([0, *map(len, buffers)]) // dtype.itemsize,
    )


def _make_piece_encoder(
    model: SentencePieceProcessor, pieces: pa.BinaryArray
) -> Encode:
    """Build a SentencePiece encoder that encodes and caches per word, unless a piece spans words."""
    if pc.any(pc.match_substring_regex(pieces, "[^ ] ")).as_py():
        return lambda text: np.array(model.encode(text), np.int32)

    @functools.lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> bytes:
        return array("i", model.encode(word)).tobytes()

    def encode(text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(encode_word, _SPACE_BETWEEN_WORDS.split(text))), np.int32
        )

    return encode


def _encode(
    texts: list[str],
    encode_a: Encode,
    encode_b: Encode,
    token_bytes: Sequence[pa.Array],
) -> pa.Array:
    prefixed = [text and f" {text}" for text in texts]
    sides = [
        ([*map(encode_a, prefixed)], token_bytes[0]),
        ([*map(encode_b, texts)], token_bytes[1]),
    ]
    expected, is_lossless = pa.array(prefixed, pa.binary()), np.ones(len(texts), bool)
    for encoded, tokens in sides:
        ids = to_list_array(encoded)
        decoded = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
        is_lossless &= np.asarray(pc.equal(pc.binary_join(decoded, b""), expected))

    def pack_ids(encoded: list[np.ndarray], tokens: pa.Array) -> pa.Array:
        dtype = np.min_scalar_type(len(tokens))
        return pc.if_else(
            is_lossless, [ids.astype(dtype).tobytes() for ids in encoded], b""
        )

    return pa.StructArray.from_arrays(
        [pack_ids(*side) for side in sides], ["a_packed", "b_packed"]
    )


def _get_byte_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Map each non-special token's bytes to its id. Ids must be in merge order to serve as ranks."""
    vocabulary = tokenizer["model"]["vocab"]
    merges = tokenizer["model"].get("merges")
    is_byte_level = (tokenizer["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    if not is_byte_level or tokenizer["normalizer"] or merges is None:
        raise ValueError("tokenizer A must be a byte-level BPE without a normalizer")
    merged_ids = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the ids of tokenizer A must follow the order of its merges")
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable, 0x100))
    special_tokens = {token["content"] for token in tokenizer["added_tokens"]}
    return {
        entry.translate(unicode_to_byte).encode("latin-1"): token_id
        for entry, token_id in vocabulary.items()
        if entry not in special_tokens
    }


def _get_piece_bytes(model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = model.id_to_piece(token_id)
    if model.is_byte(token_id):
        return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
    return piece.replace(_PIECE_SPACE, " ").encode()
