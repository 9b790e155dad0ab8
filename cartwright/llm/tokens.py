"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartwright.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")

# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN_PATTERN = re.compile(f"[{_WHITE_SPACE}][{_WHITE_SPACE}]+")

# Byte-level BPE pre-tokenization pattern. Assumes no whitespace run is followed by a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

_TEXTS_PER_STEP = 128


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenEncoder:
    """Encode text to token ids using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken`` with the same vocabulary, which is several times faster.
    Other tokenizers, and any text containing a special token, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = extract_merge_ranks(config)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for the entire text."""
        if not self._ranks or any(token in text for token in self._added_tokens):
            (encoding,) = self._general.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, ID_TYPE)
        # The last character of a whitespace run belongs to the following word.
        splits = [
            run.end() - 1
            for run in _SPACE_RUN_PATTERN.finditer(text)
            if run.end() < len(text)
        ]
        parts = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return np.concatenate(
            [self._fast.encode_to_numpy(part) for part in parts], dtype=ID_TYPE
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, options),
            ]
        )
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    substitute_chars = map(chr, count(256))
    char_to_byte = {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitute_chars)
        ): byte
        for byte in range(256)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids`` per document piece.

    ``eos_id`` is appended to each document's tokens, so an empty document yields one piece of
    length one. Only documents longer than ``capacity`` are split: the first piece holds the
    remainder and all others are full. The tokenizer file is read on the driver and broadcast.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    definition_broadcast = docs_df.sparkSession.sparkContext.broadcast(definition)
    numeric_fields = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    row_type = pa.struct({**numeric_fields, "ids": pa.binary()})

    def split_into_pieces(doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, np.array(eos_id, ID_TYPE))
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(definition_broadcast.value)
            for offset in range(0, len(batch), _TEXTS_PER_STEP):
                chunk = batch.slice(offset, _TEXTS_PER_STEP).to_pydict()
                rows = map(
                    split_into_pieces,
                    chunk["doc_id"],
                    map(encoder.encode, chunk["text"]),
                )
                yield pa.RecordBatch.from_struct_array(pa.array(chain(*rows), row_type))

    return select_texts(docs_df).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
