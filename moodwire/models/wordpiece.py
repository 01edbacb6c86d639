"""Uncased BERT WordPiece tokenization as Arrow UDFs that wrap the `tokenizers` package."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

# BERT's special tokens, subword continuation prefix and length limits.
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
CONTINUATION_PREFIX = "##"
MAX_POSITIONS = 512
MAX_PIECES = MAX_POSITIONS - 2
MAX_WORD_LENGTH = 100

# The vocabulary is sent to every task, so cap its size. Multilingual BERT has about 106,000 tokens.
MAX_VOCABULARY = 1_000_000

_MAX_REMEMBERED_WORDS = 250_000
_CONTROL_OR_FORMAT = r"(?![\t\n\r])[\p{Cc}\p{Cf}]"


@dataclass(frozen=True)
class Vocabulary:
    """A model's tokens and their IDs. IDs need not be contiguous or sorted."""

    tokens: list[str]
    ids: np.ndarray

    def __post_init__(self) -> None:
        missing = {PAD, UNKNOWN, START, END}.difference(self.tokens)
        if missing:
            raise ValueError(f"the vocabulary lacks {', '.join(sorted(missing))}")
        if len(self.tokens) > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY} tokens")

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        """Load a table with `token_id` and `token`."""
        return cls.from_arrow(collect_vocabulary(table.select("token_id", "token")))

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Vocabulary":
        """Build a vocabulary from an Arrow table with `token_id` and `token`."""
        return cls(table["token"].to_pylist(), table["token_id"].to_numpy())

    @classmethod
    def from_lines(cls, text: str) -> "Vocabulary":
        """Parse the `vocab.txt` format, in which a token's ID is its zero-based line number."""
        tokens = text.replace("\r\n", "\n").removesuffix("\n").split("\n")
        return cls(tokens, np.arange(len(tokens)))

    def id_of(self, token: str) -> int:
        return int(self.ids[self.tokens.index(token)])

    def token_ids(self, text: Column) -> Column:
        """Return unpadded IDs for [CLS], the first 510 tokens and [SEP], or NULL for NULL text."""

        @arrow_udf("array<bigint>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = BatchTokenizer(self)
            for texts in batches:
                offsets, indices, _ = tokenizer.model_input(texts)
                yield pa.ListArray.from_arrays(
                    offsets, self.ids[indices], mask=texts.is_null()
                )

        return token_ids(text)

    def piece_ids(self, text: Column) -> Column:
        """Return all token IDs without adding special tokens, or an empty array for NULL text."""

        @arrow_udf("array<bigint>")
        def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = BatchTokenizer(self)
            for texts in batches:
                offsets, indices = tokenizer.pieces(texts)
                yield pa.ListArray.from_arrays(offsets, self.ids[indices])

        return piece_ids(text)

    def piece_counts(self, text: Column) -> Column:
        """Compute `n_tokens`, `n_unknown` and `n_continuations` over the untruncated text."""

        @arrow_udf("n_tokens bigint, n_unknown bigint, n_continuations bigint")
        def piece_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = BatchTokenizer(self)
            masks = {
                "n_tokens": np.ones(len(self.tokens), bool),
                "n_unknown": np.array([token == UNKNOWN for token in self.tokens]),
                "n_continuations": np.char.startswith(self.tokens, CONTINUATION_PREFIX),
            }
            for texts in batches:
                offsets, indices = tokenizer.pieces(texts)
                counts = [
                    np.diff(_lengths_to_offsets(mask[indices])[offsets])
                    for mask in masks.values()
                ]
                yield pa.StructArray.from_arrays(counts, list(masks))

        return piece_counts(text)


def collect_vocabulary(table: DataFrame) -> pa.Table:
    """Collect a vocabulary table, fetching at most one row over the limit to detect overflow."""
    return table.limit(MAX_VOCABULARY + 1).toArrow()


class TokenWindows(NamedTuple):
    """Input windows of [CLS], up to 510 tokens and [SEP], each with its source text's index."""

    offsets: np.ndarray
    rows: np.ndarray
    owners: np.ndarray

    def per_text(self, outputs: np.ndarray) -> np.ndarray:
        """Average the windows' output vectors for each text, weighted by window length."""
        lengths = np.diff(self.offsets)
        weights = lengths / np.bincount(self.owners, lengths)[self.owners]
        first_window_indices = np.flatnonzero(np.diff(self.owners, prepend=-1))
        return np.add.reduceat(outputs * weights[:, None], first_window_indices)


class BatchTokenizer:
    """Tokenizes the batches of one task.

    Results are ragged arrays: a flat array of vocabulary indices, in which entry i spans
    `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_to_index = {token: index for index, token in enumerate(vocabulary.tokens)}
        self._start = token_to_index[START]
        self._end = token_to_index[END]
        self._tokenizer = Tokenizer(
            models.WordPiece(
                token_to_index,
                unk_token=UNKNOWN,
                max_input_chars_per_word=MAX_WORD_LENGTH,
            )
        )
        # The default cleaning would also drop U+FFFD and private-use characters, which are content.
        cleaner = normalizers.Replace(Regex(_CONTROL_OR_FORMAT), "")
        bert_normalizer = normalizers.BertNormalizer(clean_text=False, lowercase=True)
        self._tokenizer.normalizer = normalizers.Sequence([cleaner, bert_normalizer])
        self._tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        # Two-level cache: `Word`, `word,` and `word.` are separate keys, but `word` is encoded once.
        normalized_cache = _WordCache(self._encode)
        self._spellings = _WordCache(
            lambda words: normalized_cache.pieces(_pre_tokenize_ascii(words))
        )

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and vocabulary indices for all tokens, without adding special tokens."""
        pieces = self._spellings.pieces(texts.cast(pa.large_string()).fill_null(""))
        return pieces.offsets.to_numpy(), pieces.values.to_numpy()

    def model_input(self, texts: pa.Array, whole_texts: bool = False) -> TokenWindows:
        """Return each text's first window, or all of its windows if `whole_texts` is set."""
        text_offsets, pieces = self.pieces(texts)
        required_windows = -(-np.diff(text_offsets) // MAX_PIECES)
        n_windows = required_windows.clip(1, None if whole_texts else 1)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        window_no = (
            np.arange(len(text_indices)) - _lengths_to_offsets(n_windows)[text_indices]
        )
        starts = text_offsets[text_indices] + window_no * MAX_PIECES

        lengths = np.minimum(text_offsets[text_indices + 1] - starts, MAX_PIECES) + 2
        offsets = _lengths_to_offsets(lengths)
        vocab_indices = np.pad(pieces, 1)[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        ]
        vocab_indices[offsets[:-1]], vocab_indices[offsets[1:] - 1] = (
            self._start,
            self._end,
        )
        return TokenWindows(offsets, vocab_indices, text_indices)

    def _encode(self, words: pa.Array) -> pa.LargeListArray:
        encoding = self._tokenizer.encode(words.to_pylist(), is_pretokenized=True)
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            _lengths_to_offsets(lengths), np.array(encoding.ids, np.int32)
        )


class _WordCache:
    """Splits texts on spaces, which no token spans, and tokenizes only uncached words."""

    def __init__(self, tokenize: Callable[[pa.Array], pa.LargeListArray]) -> None:
        self._split_new = tokenize
        self._forget()

    def pieces(self, texts: pa.Array) -> pa.LargeListArray:
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        words = pc.split_pattern(texts, " ")
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = encoded.dictionary
        self._pieces = pa.concat_arrays(
            [self._pieces, self._split_new(self._words[n_cached:])]
        )
        word_pieces = self._pieces.take(encoded.indices[n_cached:])
        return pa.LargeListArray.from_arrays(
            word_pieces.offsets.take(words.offsets), word_pieces.values
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._pieces = pa.array([], pa.large_list(pa.int32()))


def _pre_tokenize_ascii(texts: pa.Array) -> pa.Array:
    """Apply the tokenizer's ASCII preprocessing: pad punctuation with spaces, then lowercase."""
    return pc.ascii_lower(pc.replace_substring_regex(texts, "[[:punct:]]", r" \0 "))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
