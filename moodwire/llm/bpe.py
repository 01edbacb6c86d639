"""Column functions for BPE encoding and decoding with a pretrained vocabulary.

Each task processes its partition in batches of several megabytes, concatenates the distinct words
and applies the merges to all of them through one `PairIndex`. No shuffle is needed. The output
matches the `tokenizers` library without added special tokens, truncation or padding.

Each result depends only on its own row, so duplicate rows, NULLs in other columns and the names of
other columns have no effect. NULL text is treated as empty, and text is never truncated.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from moodwire.llm.batches import (
    as_column,
    list_array,
    map_values,
    lengths_to_offsets,
    release_memory,
    flatten_text_bytes,
    sanitize_text,
)
from moodwire.llm.pair_index import BOUNDARY, MergeRules, PairIndex
from moodwire.llm.word_splitting import WordSplitter, byte_alphabet

# Limit the tokenizer file size because the vocabulary is shipped to every task.
MAX_TOKENIZER_BYTES = 64 << 20

# Indexing more text at once reduces how often the same word is merged again.
_MAX_INDEXED_BYTES = 8 << 20


class Vocabulary:
    """A byte-level or end-of-word-suffix BPE tokenizer that operates on Arrow arrays."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain BPE models are supported")
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self._merges = MergeRules(np.array(rules, np.int32).reshape(-1, 3))
        self._splitter = WordSplitter(spec)
        self._byte_ids = np.array([ids[byte] for byte in byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [ids[byte + suffix] for byte in byte_alphabet()], np.int32
        )
        special_ids = [[token["id"]] for token in spec["added_tokens"]]
        self._special_ids = pa.array(special_ids, pa.list_(pa.int32()))
        self._spellings, self._separator = _spellings(spec)

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizer.json`. Only the submitting machine needs the file."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = self._splitter.chunks(texts)
        chunks = chunks.dictionary_encode()
        release_memory()
        chunk_words = self._splitter.words(chunks.dictionary)
        # Prepend the special tokens so that they get the lowest dictionary indices.
        special_tokens = pa.array(
            self._splitter.special_words.values(), pa.large_binary()
        )
        words = pa.concat_arrays(
            [special_tokens, chunk_words.values]
        ).dictionary_encode()
        release_memory()

        merged = self._merge(words.dictionary[len(special_tokens) :])
        word_ids = pa.concat_arrays([self._special_ids, merged])
        chunk_ids = _concat_lists(
            word_ids.take(words.indices[len(special_tokens) :]), chunk_words.offsets
        )
        return _concat_lists(chunk_ids.take(chunks.indices), text_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_text_bytes(words)
        symbols = self._byte_ids[data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        tokens = PairIndex(
            np.insert(symbols, offsets, BOUNDARY), self._merges
        ).merge_all()
        boundaries = np.flatnonzero(tokens == BOUNDARY)
        return list_array(
            np.delete(tokens, boundaries), boundaries - np.arange(len(boundaries))
        )


def bpe_encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Special token strings in the text map to their own ids."""
    return map_values(
        sanitize_text(text), vocabulary.encode, "array<int>", _MAX_INDEXED_BYTES
    )


def bpe_decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, keeping special tokens and skipping NULL and unknown ids.

    If the tokenizer defines no decoder, the raw token strings are joined with spaces.
    """
    return map_values(
        as_column(token_ids).cast("array<int>"), vocabulary.decode, "string"
    )


def bpe_round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the text's `token_ids` and the `decoded` text that a model would see."""

    def with_decoded(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    result_type = "token_ids array<int>, decoded string"
    return map_values(bpe_encode(text, vocabulary), with_decoded, result_type)


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _spellings(spec: dict) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table, ending in NULL for unknown ids, and the separator."""
    vocabulary = spec["model"]["vocab"].items()
    if spec["decoder"] is None:
        bytes_by_id = {token_id: token.encode() for token, token_id in vocabulary}
        separator = b" "
    elif spec["decoder"]["type"] == "ByteLevel":
        byte_by_char = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        bytes_by_id = {
            token_id: (
                bytes(map(byte_by_char.get, token))
                if set(token) <= byte_by_char.keys()
                else token.encode()
            )
            for token, token_id in vocabulary
        }
        separator = b""
    else:
        raise ValueError(f"unsupported decoder: {spec['decoder']}")
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return (
        pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()),
        separator,
    )
