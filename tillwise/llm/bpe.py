"""Encode and decode text with a byte-level BPE vocabulary in the Hugging Face ``tokenizers`` format.

Texts are split before whitespace into *chunks*. The tokenizer's normalizer and pre-tokenizer turn each chunk
into words, and ``byte_pairs`` applies the merges within word boundaries. Each task processes a small slice
of text at a time and caches the token ids of a few megabytes of distinct chunks to avoid re-encoding them.
No shuffle is needed, and the vocabulary is read once and broadcast.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    list_array,
    chunk_ranges,
    concat_ranges,
    sha256_per_list,
    split_batches,
    string_array,
)
from tillwise.llm.byte_pairs import BPEModel, spelled_bytes

_SLICE_BYTES = 1 << 20
_KNOWN_BYTES = 6 << 20
_MAX_GROUP_BYTES = 1 << 19
_MAX_GROUP_CHUNKS = 1 << 17
# Normalizer and pre-tokenizer steps whose output is unaffected by splitting the text before whitespace.
_SUPPORTED_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "Replace",
    "Lowercase",
    "Split",
    "ByteLevel",
}
_UNSUPPORTED_OPTIONS = (
    "add_prefix_space",
    "continuing_subword_prefix",
    "dropout",
    "ignore_merges",
    "lstrip",
    "normalized",
    "rstrip",
    "single_word",
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _flatten_steps(step: Mapping | None) -> list[Mapping]:
    children = (
        step.get("normalizers") or step.get("pretokenizers") or [] if step else []
    )
    return (
        [step, *[substep for child in children for substep in _flatten_steps(child)]]
        if step
        else []
    )


def read_tokenizer(path: str) -> str:
    """Return the JSON of a tokenizer file, which must be byte-level BPE with whitespace only at the start of words."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    steps = [
        *_flatten_steps(spec["normalizer"]),
        *_flatten_steps(spec["pre_tokenizer"]),
    ]
    step_types = {step["type"] for step in steps}
    components = [spec["model"], *steps, *spec["added_tokens"]]
    if (
        spec["model"]["type"] != "BPE"
        or not {"ByteLevel"} <= step_types <= _SUPPORTED_STEPS
        or any(step["type"] != "ByteLevel" for step in _flatten_steps(spec["decoder"]))
        or any(
            component.get(option)
            for component in components
            for option in _UNSUPPORTED_OPTIONS
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and before ASCII whitespace, unless other whitespace may precede it."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Codec:
    """Encodes and decodes Arrow arrays. Added tokens are matched in the input text but never inserted."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._pairs = BPEModel(spec["model"])
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps({**spec, "model": {**spec["model"], "vocab": {}, "merges": []}})
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

        self._gives_bytes = spec["decoder"] is not None
        token_to_bytes = spelled_bytes if self._gives_bytes else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.binary(),
        )
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._counts = (
            pa.array([], pa.string()),
            np.empty(0, np.int32),
            np.empty(0, np.int32),
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct chunks, returning the flattened token ids and the token count per chunk."""
        words = []
        chunk_offsets = [0]
        added_offsets = [0]
        added_positions = []
        added_ids = []
        for chunk in chunks:
            for index, piece in enumerate(self._around_added.split(chunk)):
                if index % 2:
                    added_positions.append(len(words))
                    added_ids.append(self._added[piece])
                else:
                    words += [word for word, _ in self._split(self._normalise(piece))]
            chunk_offsets.append(len(words))
            added_offsets.append(len(added_ids))
        data = np.frombuffer(spelled_bytes("".join(words)), np.uint8)
        ids, id_offsets = self._pairs.encode(
            data, lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        )
        return np.insert(ids, id_offsets[added_positions], added_ids), np.diff(
            id_offsets[chunk_offsets] + added_offsets
        )

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        if self._known.nbytes > _KNOWN_BYTES:
            self._forget()
        matches = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_chunks))
        encoded = [
            self._encode_chunks(new_chunks[start:end].to_pylist())
            for start, end in chunk_ranges(
                get_string_buffers(new_chunks)[1], _MAX_GROUP_BYTES
            )
        ]
        columns = zip((self._ids, self._counts), *encoded, strict=True)
        self._ids, self._counts = (
            np.concatenate(column, dtype=np.int32) for column in columns
        )
        self._known = pa.concat_arrays([self._known, new_chunks])
        return cache_indices

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode non-null texts, yielding their token ids in consecutive batches."""
        data, text_offsets = get_string_buffers(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = string_array(data, chunk_offsets).dictionary_encode()
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        cache_indices = self._learn(chunks.dictionary)[chunks.indices.to_numpy()]
        ids = self._ids
        id_offsets = lengths_to_offsets(self._counts)
        counts = self._counts
        for start, end in chunk_ranges(first_chunks, _MAX_GROUP_CHUNKS):
            batch_indices = cache_indices[first_chunks[start] : first_chunks[end]]
            output_offsets = lengths_to_offsets(counts[batch_indices])[
                first_chunks[start : end + 1] - first_chunks[start]
            ]
            yield list_array(
                ids[concat_ranges(id_offsets[batch_indices], counts[batch_indices])],
                output_offsets,
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids. If the tokenizer has no decoder, tokens are joined with spaces."""
        tokens = list_array(
            self._spellings.take(ids.flatten()),
            lengths_to_offsets(ids.value_lengths().to_numpy()),
        )
        joined = pc.binary_join(tokens, b"" if self._gives_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _encode_documents(
    docs: DataFrame,
    path: str,
    extra_schema: str,
    compute_extra_columns: Callable[[Codec, pa.ListArray], dict[str, pa.Array]],
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(read_tokenizer(path))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in split_batches(batches, _SLICE_BYTES):
            codec = codec or Codec(tokenizer_bc.value)
            row_offset = 0
            for ids in codec.encode(batch["text"]):
                doc_ids = batch["doc_id"].slice(row_offset, len(ids))
                counts = ids.value_lengths().cast(pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": counts,
                        "ids": ids,
                        **compute_extra_columns(codec, ids),
                    }
                )
                row_offset += len(ids)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(
        encode_batches, f"doc_id long, n_tokens long, ids array<int>{extra_schema}"
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` per row, matching ``tokenizers`` without truncation or padding.

    Every row is encoded, including duplicates and rows with a null ``doc_id``. Null text is treated as empty.
    """
    return _encode_documents(docs, tokenizer_path, "", lambda codec, ids: {})


def _compute_checksums(codec: Codec, ids: pa.ListArray) -> dict[str, pa.Array]:
    return {
        "ids_sha256": sha256_per_list(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        ),
        "decoded_sha256": sha256_per_list(*get_string_buffers(codec.decode(ids))),
    }


def encode_with_checksums(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Like ``encode``, but add SHA-256 hex digests of the ids (as little-endian uint32) and of the decoded text."""
    encoded_df = _encode_documents(
        docs,
        tokenizer_path,
        ", ids_sha256 binary, decoded_sha256 binary",
        _compute_checksums,
    )
    digest_exprs = [
        f"lower(hex({name})) AS {name}" for name in ("ids_sha256", "decoded_sha256")
    ]
    return encoded_df.selectExpr("doc_id", "n_tokens", *digest_exprs, "ids")


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` per row. Null lists count as empty; null and unknown ids are skipped."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    vocab_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_bc.value)
        for batch in batches:
            for start, end in chunk_ranges(
                batch["ids"].offsets.to_numpy(), _MAX_GROUP_BYTES
            ):
                batch_slice = batch.slice(start, end - start)
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "text": codec.decode(batch_slice["ids"]),
                    }
                )

    valid_ids_expr = f"filter(coalesce(ids, array()), id -> id BETWEEN 0 AND {vocab_size - 1}) AS ids"
    return rows.selectExpr("bigint(doc_id) AS doc_id", valid_ids_expr).mapInArrow(
        decode_batches, "doc_id long, text string"
    )
