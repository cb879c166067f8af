"""Encode and decode text with a SentencePiece BPE model.

The sentencepiece library is only used to load the model and normalise text. Each distinct segment is tokenized
once by the `prefix_table` encoder, which produces the same token ids as the library.
"""

import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from sentencepiece import SentencePieceProcessor

from jobtrail.llm.batches import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from jobtrail.llm.columns import or_empty
from jobtrail.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"

# Limits of the per-worker token id cache: maximum number of segments and maximum segment size in bytes.
REMEMBERED_SEGMENTS = 1 << 19
REMEMBERED_BYTES = 64

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A BPE model with byte fallback and no user-defined symbols. Lookup tables are built lazily in each process."""

    def __init__(self, path: str | None = None):
        """Load a model file on the driver. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        self._proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._proto)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("only models with byte fallback are supported")

    def __getstate__(self) -> dict:
        return {"_proto": self._proto, "_byte_ids": self._byte_ids}

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Mapping from piece to token id, excluding byte, control, unknown and unused pieces."""
        processor = self._library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        return {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(
            {piece: self._library.get_score(i) for piece, i in self._ids.items()}
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split because they never occur within a character or piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            for pair in zip(piece, piece[1:]):
                separable[pair] = False
        return separable.ravel()

    def _segment_ids(self, segment: bytes) -> bytes:
        ids = array("i")
        for token in self._encoder.encode(segment.decode()):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        return ids.tobytes()

    @cached_property
    def _remembered_ids(self) -> Callable[[bytes], bytes]:
        return lru_cache(REMEMBERED_SEGMENTS)(self._segment_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Splitting at boundaries no piece can span does not affect the result."""
        normalised = [
            self._library.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        distinct_segment_ids = [
            (
                self._remembered_ids(segment)
                if len(segment) <= REMEMBERED_BYTES
                else self._segment_ids(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, byte_offsets = flatten_bytes(
            pa.array(distinct_segment_ids, pa.large_binary()).take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4, ids.view(np.int32)
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes for every id, followed by the start-of-text variants, which drop the leading space marker."""
        surfaces = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self._ids.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        start_surfaces = dict(surfaces)
        if self._library.normalize("a").startswith(SPACE_MARK):
            start_surfaces |= {
                i: surfaces[i][1:]
                for piece, i in self._ids.items()
                if piece.startswith(SPACE_MARK)
            }
        vocab_ids = range(len(self._library))
        return pa.array(
            [
                table.get(i, b"")
                for table in (surfaces, start_surfaces)
                for i in vocab_ids
            ],
            pa.large_binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        vocab_size = len(self._library)
        unk_id = self._library.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        skipped_indices = np.flatnonzero(
            (pc.binary_length(self._surfaces).to_numpy() == 0).take(ids)
        )
        ids = np.delete(ids, skipped_indices)
        offsets = offsets - np.searchsorted(skipped_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        # Split at control ids so that bytes on opposite sides cannot combine into one character.
        boundaries = np.sort(
            np.concatenate([offsets, skipped_indices - np.arange(len(skipped_indices))])
        )
        data, byte_offsets = flatten_bytes(
            _repair_utf8(unflatten_bytes(data, byte_offsets[boundaries]))
        )
        return unflatten_bytes(
            data, byte_offsets[np.searchsorted(boundaries, offsets)]
        ).view(pa.string())


def _repair_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                _ESCAPED_BYTE.sub("\ufffd", text.decode(errors="surrogateescape"))
                for text in raw.tolist()
            ]
        )


def _encode(batches: Batches, model: Broadcast, and_decode: bool) -> Batches:
    for batch in split_batches(batches, "text"):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": model.value.encode(batch["text"])}
        )
        yield (
            encoded.append_column("decoded", model.value.decode(encoded["ids"]))
            if and_decode
            else encoded
        )


def _decode(batches: Batches, model: Broadcast) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": model.value.decode(batch["ids"])}
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    and_decode: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_tokens), without BOS or EOS tokens. Requires no shuffle.

    With `and_decode`, a `decoded` column holds the round-tripped text. Null or empty text produces no ids, and
    long texts are never truncated, even if they have no spaces. Rows are processed independently, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), or_empty(text_column).alias("text")
    )
    schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>" + (
        ", decoded string" if and_decode else ""
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    encoded = map_batches(
        texts, partial(_encode, model=broadcast_model, and_decode=and_decode), schema
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def decode(
    encoded: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row into (doc_id, text). Null lists count as empty, and null or out-of-range ids as unknown."""
    id_lists = encoded.select(
        col(id_column).alias("doc_id"),
        col(ids_column).try_cast("array<int>").alias("ids"),
    )
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        id_lists,
        partial(_decode, model=broadcast_model),
        f"doc_id {id_lists.dtypes[0][1]}, text string",
    )
