"""Theme discovery assigns every item with usable words to a coherent theme."""

from collections import Counter

from moodwire.jobs.themes import discover_themes
from moodwire.plans.dashboard import discover_discussion_themes
from moodwire.sources.result_tables import VersionedTable
from tests.support import plain
from tests.support.compare import assert_same_rows


def pair_counts(word_sets):
    """Return the matching and total counts of ordered word pairs drawn from different sets."""
    word_counts = Counter(word for words in word_sets for word in words)
    n_pairs = word_counts.total() ** 2 - sum(len(words) ** 2 for words in word_sets)
    return sum(n * (n - 1) for n in word_counts.values()), n_pairs


def test_distinct_subjects_are_saved_as_separate_themes(spark, tmp_path):
    texts = [("news vaccine dose", "Positive")] * 3 + [
        ("news MATCH goal", "Negative")
    ] * 2
    rows = [
        (item_id, *row)
        for item_id, row in enumerate([*texts, ("no", None), (None, None)])
    ]
    items_df = spark.createDataFrame(
        rows, ["item_id", "public_post_comments", "sentiments"]
    )
    assert discover_themes(items_df, str(tmp_path), n_themes=2).count() == 5
    themes_df = VersionedTable(spark, f"{tmp_path}/themes").read().drop("theme_no")
    expected = [
        (["dose", "vaccine", "news"], 3, 0, 0, 3),
        (["goal", "match", "news"], 2, 2, 0, 0),
    ]
    assert_same_rows(themes_df, expected)


def test_themes_are_coherent_and_use_keywords_from_their_items(spark, tables):
    items = {item.item_id: item for item in tables.rows("feed_items")}
    words_by_id = {
        item_id: plain.extract_long_words(item.public_post_comments)
        for item_id, item in items.items()
    }
    rows = discover_discussion_themes(spark, tables.path).collect()
    labels = [
        (item_id, plain.label(item.hosted_logits))
        for item_id, item in items.items()
        if words_by_id[item_id]
    ]
    assert_same_rows([(row.item_id, row.sentiments) for row in rows], labels)
    assert len({(words_by_id[r.item_id], r.theme_no) for r in rows}) == len(
        {words_by_id[r.item_id] for r in rows}
    )

    themes = []
    for theme_no, members in plain.group_by(rows, lambda row: row.theme_no):
        themes.append([words_by_id[row.item_id] for row in members])
        (keywords,) = {tuple(row.theme_words) for row in members}
        assert 1 <= theme_no <= 8 and 1 <= len(set(keywords)) == len(keywords) <= 10
        assert set(keywords) <= frozenset().union(*themes[-1])
    if len(rows) >= 1_000:
        assert max(map(len, themes)) <= 0.8 * len(rows)
        intra_theme_matches, intra_theme_pairs = map(
            sum, zip(*map(pair_counts, themes))
        )
        total_matches, total_pairs = pair_counts(
            [words_by_id[row.item_id] for row in rows]
        )
        assert intra_theme_matches / intra_theme_pairs >= 1.5 * (
            total_matches - intra_theme_matches
        ) / (total_pairs - intra_theme_pairs)
