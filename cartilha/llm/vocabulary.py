"""Byte-level BPE vocabularies loaded from public tokenizer files."""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from cartilha.llm.arrays import (
    KeySequences,
    to_binary_array,
    to_list_array,
    as_numpy,
    dictionary_encode_keys,
    list_offsets,
    offsets_from_lengths,
    to_ragged_bytes,
)

# Pre-tokenization pattern for byte-level BPE. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pattern for text that is already a single pre-token.
UNSPLIT_PATTERN = r"[\s\S]+"

# Bytes that tokenizer files store as their own code point. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory` (default: TOKENIZER_DIR). Executors never open it."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id, which is also the token's merge rank.

    There are no special tokens: their literal strings are encoded as ordinary text.
    """

    ranks: dict[bytes, int]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raise ValueError if this class cannot reproduce its token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
            "use_regex", True
        )
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or not is_byte_level
            or pretokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"The ids in {path} are not in the order of its merges")
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = {256 + i: byte for i, byte in enumerate(unprintable_bytes)}
        special_ids = {token["id"] for token in config["added_tokens"]}
        ordinary_tokens = (
            (token, rank)
            for token, rank in model["vocab"].items()
            if rank not in special_ids
        )
        return cls(
            {
                token.translate(to_latin1).encode("latin-1"): rank
                for token, rank in ordinary_tokens
            }
        )

    def token_bytes(self) -> pa.Array:
        """Return the token bytes indexed by token id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )

    def common_words(self, count: int = 3000) -> list[str]:
        """Return words from the `count` lowest-id tokens made of a space and three or more letters a-z."""
        words = filter(regex.compile(rb" [a-z]{3,}").fullmatch, self.ranks)
        return [word[1:].decode() for word in sorted(words, key=self.ranks.get)[:count]]

    def merger(self, pattern: str) -> tiktoken.Encoding:
        """Build an encoding that applies the BPE merges within each match of `pattern`."""
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def text_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function mapping texts to a ragged array of ids, encoding each distinct phrase once."""
        encoding = self.merger(SPLIT_PATTERN)
        token_lengths = np.diff(to_ragged_bytes(self.token_bytes().fill_null(b""))[1])

        def encode_chunk(chunk: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(chunk, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
                encode_pretoken = self.merger(UNSPLIT_PATTERN).encode_ordinary
                pretokens = _build_pretokenizer(chunk)(chunk)
                return np.fromiter(
                    chain.from_iterable(map(encode_pretoken, pretokens)), np.uint32
                )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            phrases = _split_into_phrases(texts)
            data, offsets = to_ragged_bytes(phrases.distinct)
            # Encode phrases adjoining at a safe split point in one call, then separate them by byte offset.
            chunk_offsets = offsets[
                np.append(~_find_safe_split_offsets(data)[offsets[:-1]], True)
            ]
            chunks = as_numpy(
                to_binary_array(data, chunk_offsets).cast(pa.large_string())
            )
            ids = np.concatenate([np.zeros(0, np.uint32), *map(encode_chunk, chunks)])
            return _reassemble_texts(
                phrases,
                ids,
                offsets_from_lengths(token_lengths[ids]).searchsorted(offsets),
            )

        return encode


def pre_tokens(texts: pa.Array) -> KeySequences:
    """Split each text into pre-tokens using `SPLIT_PATTERN`."""
    phrases = _split_into_phrases(texts)
    data, _ = to_ragged_bytes(phrases.distinct)
    pretokenize = _build_pretokenizer(data[data > 0x7F].tobytes().decode())
    matches = pa.array(
        map(pretokenize, as_numpy(phrases.distinct.cast(pa.large_string()))),
        pa.list_(pa.string()),
    )
    encoded = dictionary_encode_keys(matches.flatten(), list_offsets(matches))
    return KeySequences(
        encoded.distinct, *_reassemble_texts(phrases, encoded.indices, encoded.offsets)
    )


def _build_pretokenizer(characters: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches `tiktoken` exactly on text made of ASCII and `characters`.

    `regex` may support a newer Unicode version, whose added letters and digits `tiktoken` treats as symbols.
    """
    charset = "".join(set(characters))
    alphanumeric = r"[\p{L}\p{N}]"
    byte_vocab = Vocabulary({bytes([byte]): byte for byte in range(256)})
    supported = bytes(byte_vocab.merger(alphanumeric).encode_ordinary(charset)).decode()
    replacements = dict.fromkeys(
        map(ord, set(regex.findall(alphanumeric, charset)) - set(supported)), "?"
    )
    pattern = regex.compile(SPLIT_PATTERN)

    def split(text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in pattern.finditer(text.translate(replacements))
        ]

    return split if replacements else pattern.findall


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where a space follows non-whitespace. No pre-token crosses these offsets.

    Any byte that could end a Unicode whitespace character is conservatively treated as whitespace.
    """
    ends_whitespace = np.isin(
        np.arange(256), [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
    )
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (data[1:] == 0x20) & ~ends_whitespace[data[:-1]]
    return split_mask


def _split_into_phrases(texts: pa.Array) -> KeySequences:
    """Split texts at safe split points into dictionary-encoded phrases.

    Phrases repeat so often that it is cheaper to pre-tokenize only the distinct ones.
    """
    data, offsets = to_ragged_bytes(texts)
    split_mask = np.append(_find_safe_split_offsets(data), True)
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    return dictionary_encode_keys(
        to_binary_array(data, starts), starts.searchsorted(offsets)
    )


def _reassemble_texts(
    phrases: KeySequences, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a ragged array with a row per distinct phrase into one with a row per text."""
    expanded = to_list_array(values, offsets).take(phrases.indices)
    return as_numpy(expanded.flatten()), list_offsets(expanded)[phrases.offsets]
