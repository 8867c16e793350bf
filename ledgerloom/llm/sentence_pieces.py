"""Shuffle-free SentencePiece encoding and decoding.

The model file is broadcast, and each task tokenizes its texts with `piece_lattice`. If no piece
contains a given pair of adjacent characters, every lattice path has a token boundary between them.
Texts are split at these boundaries into segments, mostly words, and each distinct segment in a
chunk is tokenized once. The `sentencepiece` package is only used to read the file and apply the
model's normalization.
"""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerloom.llm.batches import iter_chunk_slices
from ledgerloom.llm.frames import limit_arrow_batches, with_derived_columns
from ledgerloom.llm.piece_lattice import PieceLattice
from ledgerloom.llm.vocabularies import broadcast_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_CHUNK_BYTES = 8 << 20
# Splitting texts and assembling ids takes many times the input size, so process chunks in parts.
_PART_BYTES = 1 << 18
_TEXT_BATCH_SIZE = 256


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` to `docs` using a unigram or BPE model file.

    The ids match SentencePiece's own output, without BOS and EOS tokens. They are decoded right
    away, and `round_trip` is true if the result equals the input text. Ties between paths go to the
    one with the longer last piece. Null text yields null ids and 0 tokens, and empty text yields no
    ids. Texts are never truncated. All rows are returned, including duplicates, and empty input
    yields an empty result. Input columns with the same name as an output column are overwritten,
    and all others pass through.
    """
    limit_arrow_batches(docs.sparkSession)
    model = _broadcast_model(docs.sparkSession, model_file)

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model.value)
        decoder = Decoder(model.value)
        for chunk in (
            texts[rows]
            for texts in batches
            for rows in iter_chunk_slices(texts, _CHUNK_BYTES)
        ):
            parts = [chunk[rows] for rows in iter_chunk_slices(chunk, _PART_BYTES)]
            for ids, part in zip(encoder.ids_of_each(parts), parts):
                decoded = pa.concat_arrays(list(decoder.texts(ids)))
                round_trip = pc.equal(decoded, part).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    def build_columns(encoded: Column) -> dict[str, Column]:
        return {
            "token_ids": encoded["ids"],
            "n_tokens": F.greatest(F.array_size(encoded["ids"]), F.lit(0)),
            "round_trip": encoded["round_trip"],
        }

    return with_derived_columns(docs, encode(F.make_valid_utf8("text")), build_columns)


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode `token_ids` and add the text to `df` as `decoded`.

    The result is the original text after the model's normalization, with U+2581 always treated as a
    space. A null array decodes to null. Control ids and null elements are skipped, invalid UTF-8
    becomes U+FFFD, and an out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model.value)
        for ids in batches:
            yield from decoder.texts(ids)

    return df.withColumn("decoded", decode(F.col("token_ids").cast("array<int>")))


def _parse_model(model_bytes: bytes) -> sentencepiece_model_pb2.ModelProto:
    return sentencepiece_model_pb2.ModelProto.FromString(model_bytes)


def _broadcast_model(spark: SparkSession, model_file: str | None) -> Broadcast[bytes]:
    broadcast = broadcast_vocabulary(spark, model_file, DEFAULT_MODEL)
    model = _parse_model(broadcast.value)
    trainer = model.trainer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
        or any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        )
    ):
        raise ValueError(
            "only plain unigram and BPE models with leading spaces are supported"
        )
    return broadcast


def _parse_byte_piece(piece: str) -> int:
    """Return the value of a byte piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


class Encoder:
    """Encodes texts as lists of token ids. Uses literal spaces internally instead of U+2581."""

    def __init__(self, model_bytes: bytes) -> None:
        model = _parse_model(model_bytes)
        entries = list(enumerate(model.pieces))
        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        self._id_of = {
            e.piece.replace(_SPACE, " "): id_
            for id_, e in entries
            if e.type == e.NORMAL
        }
        self._id_of_byte = {
            _parse_byte_piece(e.piece): id_ for id_, e in entries if e.type == e.BYTE
        }
        self._lattice = PieceLattice(
            {piece: model.pieces[id_].score for piece, id_ in self._id_of.items()},
            merges=model.trainer_spec.model_type == model.trainer_spec.BPE,
        )
        # Whether text can be split between two bytes. 0x80-0xBF are UTF-8 continuation bytes.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._id_of for pair in itertools.pairwise(piece.encode())
        }:
            self._is_cut[pair] = False

    def ids(self, texts: pa.StringArray) -> pa.ListArray:
        return next(self.ids_of_each([texts]))

    def ids_of_each(self, parts: Sequence[pa.StringArray]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each part in order, tokenizing shared segments only once."""
        segments, offsets = zip(
            *(self._stretches(texts.fill_null("")) for texts in parts)
        )
        dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        del segments
        order = pc.sort_indices(dict_array.dictionary).to_numpy()
        encoded = self._searched(dict_array.dictionary.take(order)).take(
            np.argsort(order)
        )
        indices = dict_array.indices
        for texts, text_offsets in zip(parts, offsets):
            part_indices = indices[: text_offsets[-1]]
            indices = indices[text_offsets[-1] :]
            yield self._joined(
                encoded.take(part_indices), text_offsets, texts.is_null()
            )

    def _joined(
        self,
        segment_tokens: pa.ListArray,
        text_offsets: np.ndarray,
        is_null: pa.BooleanArray,
    ) -> pa.ListArray:
        """Concatenate per-segment token ids into one list per text."""
        ids = segment_tokens.values.to_numpy()
        offsets = segment_tokens.offsets.to_numpy()[text_offsets]
        # Collapse consecutive unknown characters within a text into a single id.
        unknown = np.flatnonzero(ids == self._processor.unk_id())
        duplicates = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], offsets)
        offsets = (offsets - np.searchsorted(duplicates, offsets)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, duplicates), mask=is_null
        )

    def _stretches(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Normalize and split texts, returning all segments and each text's offsets into them."""
        normalized = (self._processor.normalize(text.as_py()) for text in texts)
        utf8_texts = [text.replace(_SPACE, " ").encode() for text in normalized]
        offsets = np.cumsum([0, *map(len, utf8_texts)])
        raw = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_start = np.zeros(len(raw) + 1, bool)
        is_start[1:-1] = self._is_cut[raw[:-1], raw[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, raw))
        )
        return segments, np.searchsorted(starts, offsets)

    def _searched(self, segments: pa.StringArray) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        parts = (
            segments[rows].to_pylist()
            for rows in iter_chunk_slices(segments, _PART_BYTES)
        )
        for pieces in self._lattice.pieces_of_each(
            itertools.chain.from_iterable(parts)
        ):
            for piece in pieces:
                if piece in self._id_of:
                    ids.append(self._id_of[piece])
                elif self._id_of_byte:
                    ids.extend(self._id_of_byte[byte] for byte in piece.encode())
                else:
                    ids.append(self._processor.unk_id())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model_bytes: bytes) -> None:
        model = _parse_model(model_bytes)
        normalizer = model.normalizer_spec
        strip_leading_space = (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )

        def piece_to_bytes(
            entry: sentencepiece_model_pb2.ModelProto.SentencePiece,
        ) -> bytes:
            if entry.type == entry.BYTE:
                return bytes([_parse_byte_piece(entry.piece)])
            if entry.type == entry.UNKNOWN:
                return model.trainer_spec.unk_surface.encode()
            return b"" if entry.type == entry.CONTROL else entry.piece.encode()

        self._spellings = pa.array(map(piece_to_bytes, model.pieces), pa.binary())
        self._prefix = _SPACE if strip_leading_space else ""

    def texts(self, ids: pa.ListArray) -> Iterator[pa.StringArray]:
        """Decode `ids` and yield the texts in small batches."""
        for start in range(0, len(ids), _TEXT_BATCH_SIZE):
            yield self._spelled(ids[start : start + _TEXT_BATCH_SIZE])

    def _spelled(self, ids: pa.ListArray) -> pa.StringArray:
        offsets = np.cumsum(
            [0, *pc.list_value_length(ids).fill_null(0).to_numpy()], dtype=np.int32
        )
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids.flatten()).fill_null(b"")
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self._prefix).replace(_SPACE, " ")
            for raw in pc.binary_join(piece_bytes, b"").to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )
