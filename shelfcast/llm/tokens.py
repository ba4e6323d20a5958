"""Byte-level BPE token counting and encoding, with a fast path for single-token pre-tokens.

At load time, every vocabulary string is run through the BPE merges. Those that round-trip to a single
token go into a lookup table, so a matching pre-token counts as 1 without merging. Vocabulary
membership alone is not enough, because the merges may split a string differently. The remaining
pre-tokens are deduplicated and then merged by the tokenizer library's own model.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from shelfcast.llm.pretokens import pretoken_bounds
from shelfcast.llm.tables import whole_text
from shelfcast.llm.workers import (
    BATCH_BYTES,
    split_bytes,
    concat_bytes,
    map_texts,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Limits for the per-worker cache of token ids for merged pre-tokens.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHE_KEY_BYTES = 48

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(UNPRINTABLE_BYTES)}
UNICODE_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()}
BYTE_ALPHABET = "".join(chr(BYTE_TO_UNICODE.get(byte, byte)) for byte in range(256))


@dataclass(frozen=True)
class Encoder:
    """A tokenizer with a lookup table of round-trip tokens. Returns the library's ids, with no extra tokens.

    A special token in the text is encoded as its single id, matching the library's default. There is
    no truncation or padding. Ids are packed as little-endian unsigned integers of `id_bytes` bytes.
    """

    definition: str
    id_bytes: int
    whole_tokens: dict[bytes, bytes]
    specials: tuple[bytes, ...]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Encoder":
        """Load a tokenizer file, by default from TOKENIZER_DIR, and precompute the round-trip tokens.

        The file is only needed on the driver.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        definition = file.read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        _require_plain_byte_level(tokenizer)
        id_bytes = 2 if max(tokenizer.get_vocab().values()) < 1 << 16 else 4
        added_tokens = tokenizer.get_added_tokens_decoder()
        special_tokens = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        token_to_id = find_round_trip_tokens(tokenizer) | special_tokens
        packed_ids = {
            text: token_id.to_bytes(id_bytes, "little")
            for text, token_id in token_to_id.items()
        }
        return cls(definition, id_bytes, packed_ids, tuple(special_tokens))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without building its id sequence."""
        return np.diff(self._look_up(texts)[2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        packed_ids, indices, offsets = self._look_up(texts)
        content, _ = concat_bytes(packed_ids.take(indices))
        return np.frombuffer(content, f"<u{self.id_bytes}"), offsets

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed ids per distinct pre-token, the dictionary indices, and each text's token offsets."""
        content, text_offsets = concat_bytes(texts)
        pretoken_offsets = pretoken_bounds(content, text_offsets, self.specials)
        pretokens = pc.dictionary_encode(split_bytes(content, pretoken_offsets))
        get_precomputed = self.whole_tokens.get
        get_cached = self._memo.get
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [
            get_precomputed(pretoken) or get_cached(pretoken) or self._merge(pretoken)
            for pretoken in distinct
        ]
        packed_ids = pa.array(ids, pa.binary())
        indices = pretokens.indices.to_numpy()
        n_tokens = pc.binary_length(packed_ids).to_numpy() // self.id_bytes
        return (
            packed_ids,
            indices,
            lengths_to_offsets(n_tokens[indices])[
                np.searchsorted(pretoken_offsets, text_offsets)
            ],
        )

    def _merge(self, pretoken: bytes) -> bytes:
        tokens = self._model.tokenize(
            pretoken.decode("latin-1").translate(BYTE_ALPHABET)
        )
        ids = b"".join([token.id.to_bytes(self.id_bytes, "little") for token in tokens])
        if len(pretoken) <= MAX_CACHE_KEY_BYTES:
            if len(self._memo) >= MAX_CACHE_ENTRIES:
                self._memo.clear()
            self._memo[pretoken] = ids
        return ids

    @cached_property
    def _model(self) -> BPE:
        return Tokenizer.from_str(self.definition).model

    @cached_property
    def _memo(self) -> dict[bytes, bytes]:
        return {}


def find_round_trip_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map raw bytes to token id for each vocabulary string that BPE encodes as exactly its own token."""
    model = tokenizer.model
    return {
        text.translate(UNICODE_TO_BYTE).encode("latin-1"): token_id
        for text, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in model.tokenize(text)] == [token_id]
    }


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace the `n_bytes` (UTF-8) and `n_tokens` columns for the full `text`, without a shuffle.

    Both are 0 for null or empty text. Duplicate rows are kept, other columns pass through unchanged,
    and empty input gives empty output.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    n_tokens = map_texts(
        "text",
        lambda texts: pa.array(broadcast_encoder.value.count(texts)),
        "bigint",
        BATCH_BYTES,
    )
    n_bytes = F.octet_length(whole_text("text")).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _require_plain_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(tokenizer.model, BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without normaliser, dropout or prefix space is supported"
        )
