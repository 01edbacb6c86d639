"""Tests for benchmark decontamination against a brute-force containment search."""

import pytest

from moodwire.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_words,
    prose,
    table,
)
from tests.support.compare import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, 1 << 20), (0.5, 9000), (1, 1 << 20)]
)
def test_find_contamination_matches_brute_force(spark, threshold, block_bytes):
    word_counts = [2, 4, 5, 6, 9, 14, 20, 33, 64, 130, 300] * 3
    items = [
        (item_id, prose(item_id, n_words))
        for item_id, n_words in enumerate(word_counts)
    ]
    docs = [
        (
            100 * n_edits + item_id,
            f"{prose(-item_id - 50, 300)} {replace_random_words(text, item_id, n_edits)} {prose(99, 7)}",
        )
        for item_id, text in items
        for n_edits in range(3)
    ]
    words = generate_random_words(9, 130)
    docs += [
        (1000, f"{' '.join(words[60:])} {prose(77, 100_000)} {' '.join(words[:64])}")
    ]
    docs += [
        (1001, items[6][1].upper().replace(" ", ",\n")),
        (None, items[7][1]),
        docs[0],
    ]
    docs += list(enumerate(EDGE_CASE_TEXTS, 2000))
    items += [items[5], (None, items[5][1]), (50, None), (51, ""), (52, "?!")]

    matches_df = find_contamination(
        table(spark, docs),
        table(spark, items, ITEM_SCHEMA),
        threshold=threshold,
        block_bytes=block_bytes,
    )
    expected = brute_force.contamination(docs, items, threshold=threshold)
    assert_same_rows(matches_df.drop("text_hash"), expected)
    assert {(1000, 9, 1.0), (1001, 6, 1.0)} <= set(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item_text = prose(1, 14)
    # A 12-word prefix contains 8 of the item's 10 shingles; an 11-word prefix contains only 7.
    clean_rows = [
        (1, prose(1, 11)),
        (2, None),
        (None, "other"),
        (3, "same"),
        (3, "same"),
    ]
    docs_df = table(
        spark,
        [*clean_rows, (1, prose(1, 12)), (None, item_text), (4, f"see: {item_text}.")],
    )
    assert_same_rows(
        drop_contaminated(docs_df, table(spark, [(1, item_text)], ITEM_SCHEMA)),
        table(spark, clean_rows),
    )
    assert (
        drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count()
        == docs_df.count()
    )
