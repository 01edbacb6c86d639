"""BPE pre-tokenization: split texts into the words within which merges are applied."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from moodwire.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    flatten_text_bytes,
)

# The two standard split patterns: one for end-of-word vocabularies, which drops whitespace, and
# one for byte-level vocabularies, which preserves it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = string.whitespace.encode() + b"\xc2\xe1\xe2\xe3"

# A chunk of Latin-1 letters is one word under both patterns.
_ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Code points below the combining marks behave the same in all Unicode versions and are already NFC.
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible characters map to themselves."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


class WordSplitter:
    """Splits text using the special tokens, normalizer and pre-tokenizer of a `tokenizer.json`."""

    def __init__(self, spec: dict) -> None:
        pattern, self._lowercases = _parse_tokenizer_spec(spec)
        self._pattern = regex.compile(pattern)
        self._keeps_space = pattern == BYTE_PATTERN
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._unicode_rules = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )

        special_tokens = [token["content"] for token in spec["added_tokens"]]
        # 0xFF never occurs in UTF-8, so this prefix prevents collisions with ordinary words.
        self.special_words = {
            token: b"\xff" + token.encode() for token in special_tokens
        }
        longest_first = map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        self._specials = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._shortest_special = min(map(len, special_tokens), default=0)
        all_bytes = set(range(256))
        letters = set(string.ascii_letters.encode())
        word_start_bytes = all_bytes - {
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        }
        delimiters = set(range(128)) - letters - set("".join(special_tokens).encode())
        self._is_letter, self._closes_word, self._takes_space = (
            bytes(byte in byte_set for byte in range(256))
            for byte_set in (letters, delimiters, word_start_bytes)
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed word boundaries. Return the chunks and per-text chunk offsets.

        Chunks repeat far more often than texts, so most do not need to be split into words again.
        """
        data, offsets = flatten_text_bytes(texts)
        is_letter, is_delimiter, allows_prefix_space = (
            np.frombuffer(data.tobytes().translate(table), bool)
            for table in (self._is_letter, self._closes_word, self._takes_space)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & allows_prefix_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_delimiter[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
            boundaries, offsets
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalized UTF-8 words, mapping special tokens via `special_words`."""
        is_single_word = pc.match_substring_regex(chunks, _ONE_WORD)
        single_words = chunks.filter(is_single_word)
        single_words = (
            single_words if self._keeps_space else pc.ascii_ltrim(single_words, " ")
        )
        single_words = pc.utf8_lower(single_words) if self._lowercases else single_words
        split_chunks = list(
            map(self._split, chunks.filter(pc.invert(is_single_word)).to_pylist())
        )

        words = [
            pa.array(list(chain(*split_chunks)), pa.large_binary()),
            single_words.cast(pa.large_binary()),
        ]
        counts = np.append(
            np.fromiter(map(len, split_chunks), np.int64),
            np.ones(len(single_words), np.int64),
        )
        order = np.argsort(is_single_word.to_numpy(zero_copy_only=False), kind="stable")
        word_lists = list_array(pa.concat_arrays(words), lengths_to_offsets(counts))
        return word_lists.take(np.argsort(order, kind="stable"))

    def _split(self, chunk: str) -> list[str | bytes]:
        if len(chunk) < self._shortest_special:
            return self._ordinary_words(chunk)
        words = []
        for index, part in enumerate(self._specials.split(chunk)):
            words += (
                [self.special_words[part]] if index % 2 else self._ordinary_words(part)
            )
        return words

    def _ordinary_words(self, text: str) -> list[str | bytes]:
        if text.isascii() or max(text) < _FIRST_COMBINING_MARK:
            return self._pattern.findall(text.lower() if self._lowercases else text)
        # Case, composition and letter classes must follow the tokenizer's own Unicode tables.
        tokenizer = self._unicode_rules
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        words = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return [word.translate(self._byte_of).encode("latin-1") for word, _ in words]


def _parse_tokenizer_spec(spec: dict) -> tuple[str, bool]:
    """Return the split pattern and lowercase flag. Raise ValueError for unsupported tokenizers."""
    for token in spec["added_tokens"]:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(flags) or " " in token["content"]:
            raise ValueError(
                f"the added token {token['content']!r} is not a plain special token"
            )

    match _component_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = BYTE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": split_pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if split_pattern == {"Regex": WORD_PATTERN}:
            pattern = WORD_PATTERN
        case steps:
            raise ValueError(f"unsupported pre-tokenizer: {steps}")

    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pattern == WORD_PATTERN:
        supported_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    normalizers = _component_steps(spec["normalizer"], "normalizers")
    if any(step not in supported_normalizers for step in normalizers):
        raise ValueError(f"unsupported normalizer: {normalizers}")
    return pattern, {"type": "Lowercase"} in normalizers


def _component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []
