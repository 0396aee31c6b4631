"""Byte-level BPE encoding and decoding for a given vocabulary, producing the same token ids as tiktoken."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Mapping
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfshare.llm.arrays import from_list_array, to_list_array
from shelfshare.llm.frames import release_memory, make_text_udf, with_struct_fields
from shelfshare.llm.piece_model import from_piece, serialize, to_piece

# The pre-tokenization pattern used to build the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The regex package recognizes them; tiktoken treats them as symbols.
NEWER_CHARACTERS = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
# Byte values below the lowest UTF-8 lead byte in NEWER_CHARACTERS. Text with only these needs no masking.
_SAFE_BYTES = bytes(range(0xD5))
# Limits on the per-task pre-token cache: number of entries, and total bytes of cached token ids.
CACHED_PRE_TOKENS, CACHED_BYTES = 2**18, 2**24
ROWS_PER_BATCH = 256


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file on the submitting machine. Each line holds a base64 token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE column functions for one vocabulary. A token's id is its rank; there are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ranks = {token: rank for token, rank in ranks.items() if token}
        self.model = serialize(ranks)
        self._ids = np.array(list(ranks.values()), np.int32)
        self._split_pattern = split_pattern

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, one pre-token at a time. Null is treated as empty.

        Invalid UTF-8 bytes are encoded as U+FFFD.
        """
        return make_text_udf(self._encoder(), "array<int>")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, which may end mid-character. Null gives empty bytes; an unknown id gives null."""
        return _make_token_id_udf(self._decode, "binary")(token_ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text)."""
        encode = self._encoder()

        def encode_and_verify(texts: list[bytes]) -> pa.Array:
            ids = encode(texts)
            lossless = pc.equal(self._decode(ids), pa.array(texts, pa.binary()))
            columns = {
                "token_ids": ids,
                "n_tokens": from_list_array(ids)[1],
                "lossless": lossless,
            }
            return pa.record_batch(columns).to_struct_array()

        return make_text_udf(
            encode_and_verify, "token_ids array<int>, n_tokens bigint, lossless boolean"
        )(text)

    def checksums(self, token_ids: Column | str) -> Column:
        """Return ``n_tokens`` and SHA-256 checksums of the ids (as little-endian uint32) and of the decoded bytes.

        All ids must be in the vocabulary. When chained directly onto ``encode``, both run in the same
        Python worker and the ids never leave it.
        """

        def compute_checksums(rows: pa.ListArray) -> pa.Array:
            ids, counts = from_list_array(rows)
            columns = {
                "n_tokens": counts,
                "ids_sha256": [
                    sha256(row).hexdigest()
                    for row in np.split(ids.astype("<u4"), counts.cumsum()[:-1])
                ],
                "decoded_sha256": [
                    sha256(data).hexdigest() for data in self._decode(rows).to_pylist()
                ],
            }
            return pa.record_batch(columns).to_struct_array()

        return _make_token_id_udf(
            compute_checksums,
            "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        )(token_ids)

    @cached_property
    def _tokens(self) -> pa.Array:
        """The token bytes for each piece in the SentencePiece model."""
        pieces = sentencepiece.SentencePieceProcessor(
            model_proto=self.model
        ).id_to_piece(list(range(len(self._ids))))
        return pa.array(map(from_piece, pieces), pa.binary())

    def _encoder(self) -> _Encoder:
        return _Encoder(self.model, self._ids, self._tokens, self._split_pattern)

    def _decode(self, rows: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(rows.flatten(), pa.array(self._ids)))
        return pc.binary_join(
            to_list_array(tokens, rows.value_lengths().fill_null(0).to_numpy()), b""
        )


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless``, which is false only for a text that is not valid UTF-8.

    A null or empty text has no tokens. Each row is encoded independently, regardless of its id.
    """
    return with_struct_fields(docs, codec.encode_checked("text"))


def _make_token_id_udf(
    func: Callable[[pa.ListArray], pa.Array], return_type: str
) -> Callable[..., Column]:
    def process_batch(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(rows.slice(start, ROWS_PER_BATCH))
                for start in range(0, len(rows), ROWS_PER_BATCH)
            ]
        )

    return arrow_udf(process_batch, return_type)


class _Encoder:
    """Encodes batches of texts within one task. Most pre-tokens repeat, so their BPE merge results are cached."""

    def __init__(
        self, model: bytes, ids: np.ndarray, tokens: pa.Array, split_pattern: str
    ) -> None:
        self._model = model
        self._ids = ids
        self._tokens = tokens
        self._split = regex.compile(split_pattern)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: list[bytes]) -> pa.Array:
        if (
            not 0 < len(self._known) <= CACHED_PRE_TOKENS + len(self._ids)
            or self._known_bytes > CACHED_BYTES
        ):
            self._known, self._known_bytes = dict(self._whole_tokens), 0
        pre_tokenized = list(map(self._pre_tokens, texts))
        self._learn(list(set().union(*pre_tokenized).difference(self._known)))
        encoded = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            [len(ids) // 4 for ids in encoded],
        )

    def __del__(self) -> None:
        """Free the cache. Workers are reused across tasks and should not hold this memory while idle."""
        if vars(self).get("_known"):
            vars(self).clear()
            release_memory()

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _whole_tokens(self) -> dict[str, bytes]:
        """Initial cache entries. A pre-token in the vocabulary is one token, even if no merge sequence produces it."""
        texts = (
            token.decode(errors="surrogateescape") for token in self._tokens.to_pylist()
        )
        return {text: token_id.tobytes() for text, token_id in zip(texts, self._ids)}

    def _pre_tokens(self, data: bytes) -> list[str]:
        text = data.decode(errors="replace")
        masked, n_masked = (
            NEWER_CHARACTERS.subn("\ufffd", text)
            if data.translate(None, _SAFE_BYTES)
            else (text, 0)
        )
        if not n_masked and not self._split.groups:
            return self._split.findall(text, concurrent=False)
        return [text[slice(*match.span())] for match in self._split.finditer(masked)]

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = self._processor.encode(
            [to_piece(pre_token.encode()) for pre_token in pre_tokens], num_threads=1
        )
        piece_ids, counts = from_list_array(pa.array(pieces, pa.list_(pa.int32())))
        ids = self._ids[piece_ids].tobytes()
        ends = (4 * counts.cumsum()).tolist()
        self._known.update(
            zip(pre_tokens, [ids[start:end] for start, end in zip([0, *ends], ends)])
        )
        self._known_bytes += len(ids)
