"""A size-bounded Bloom filter for pruning large, non-matching rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from moodwire.llm.batches import list_array

# Cap the filter at 32 MB because it is shipped to every task.
MAX_WORDS = 1 << 22

# Each key sets its bits within one 64-bit word. The false positive rate is about 1 in 150.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def bloom_might_contain(
    key: Column, keys_df: DataFrame, max_words: int = MAX_WORDS
) -> Column:
    """Test whether `key` might be in the single column of `keys_df`. The result is never NULL.

    Both must have the same type, and `keys_df` is read twice. Follow with a join to remove false
    positives, which increase once the keys outgrow `max_words`. There are no false negatives.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    word_idx, mask = _word_index_and_mask(keys_df[0], n_words)
    word_masks = keys_df.groupBy(word_idx).agg(bit_or(mask)).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()

    # Use a scalar subquery instead of a literal to keep the filter out of the query plan string.
    table = pa.table({"words": list_array(words, np.array([0, n_words]))})
    word_idx, mask = _word_index_and_mask(key, n_words)
    return (
        get(keys_df.sparkSession.createDataFrame(table).scalar(), word_idx).bitwiseAND(
            mask
        )
        == mask
    )


def _word_index_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the key's word index and its bitmask within that word."""
    key_hash = xxhash64(key)
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_idx = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(n_words)).cast("int"), mask
