"""Tokenizers that encode a text word by word, so that each distinct word is encoded only once.

A word starts with a space and ends before the next space that follows a non-whitespace character.
Neither tokenizer allows a token or merge to cross this boundary, so a text's tokens are the
concatenation of its words' tokens.
"""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cartwright.llm.tokens import (
    TokenEncoder,
    default_tokenizer_path,
    extract_merge_ranks,
)
from cartwright.llm.word_arrays import WordBatch, split_words, concat_text_bytes

_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 2**14

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


class Vocabulary(Protocol):
    """A tokenizer that is loaded on the driver and serialized to the executors with the job."""

    @property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, treating special token strings as ordinary text."""


def split_space_prefixed_words(texts: pa.Array) -> WordBatch:
    """Prepend a space to each text and split it into words. A final space starts no new word."""
    data, offsets = concat_text_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    space_offsets = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    preceding_bytes = (
        data[space_offsets - 2].astype(np.int32) << 8 | data[space_offsets - 1]
    )
    is_word_start = np.zeros(len(data), bool)
    is_word_start[space_offsets[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = (
        True
    )
    is_word_start[offsets[1:] - 1] = False
    return split_words(data, offsets, np.ones(len(data), bool), is_word_start)


class ByteLevelVocabulary:
    """A plain byte-level BPE in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str | None = None):
        definition = json.loads(
            Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        )
        ranks = extract_merge_ranks(definition)
        if ranks is None:
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        tokens_by_id = {token_id: token for token, token_id in ranks.items()}
        self.token_bytes = pa.array(
            tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
        )
        self._definition = json.dumps(definition | {"added_tokens": []})

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words as one text, split where trailing whitespace could merge across words."""
        data, offsets = concat_text_bytes(words)
        has_trailing_whitespace = pc.not_equal(pc.utf8_rtrim_whitespace(words), words)
        split_offsets = [
            0,
            *offsets[1:][np.asarray(has_trailing_whitespace)],
            len(data),
        ]
        texts = (
            data[start:end].tobytes().decode() for start, end in pairwise(split_offsets)
        )
        ids = np.concatenate([self._encoder.encode(text) for text in texts]).astype(
            np.int32
        )
        token_ends = pc.binary_length(self.token_bytes).to_numpy()[ids].cumsum()
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(offsets, "right").astype(np.int32), ids
        )

    @cached_property
    def _encoder(self) -> TokenEncoder:
        return TokenEncoder(self._definition)


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to its input and has no multi-word pieces."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("the model has pieces that span several words")
        self.token_bytes = pa.array(
            (
                bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                if self._model.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word without its leading space, which the model adds back."""
        stripped = pc.utf8_slice_codeunits(words, 1)
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (stripped.slice(start, _WORDS_PER_CALL) for start in batch_starts)
        encoded = (
            self._model.encode(batch.to_pylist(), num_threads=1) for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        )
