"""Theme discovery for labelled items."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from moodwire.functions.text import distinct_words
from moodwire.operators.columns import with_column_no_pushdown
from moodwire.operators.grouping import broadcast_if_small
from moodwire.operators.themes import assign_themes, describe_themes
from moodwire.schemas import LABEL_COLUMN, TEXT_COLUMN
from moodwire.session import materialize
from moodwire.sources.result_tables import VersionedTable

log = logging.getLogger(__name__)

N_THEMES = 8


def discover_themes(items: DataFrame, out: str, n_themes: int = N_THEMES) -> DataFrame:
    """Learn themes from the text only, write them to `themes`, and return each item's theme.

    Items without a word of at least four letters are excluded.
    """
    tokenized = with_column_no_pushdown(
        items, "words", distinct_words(col(TEXT_COLUMN))
    ).filter(size("words") > 0)
    item_words = materialize(
        tokenized.select("item_id", "words", LABEL_COLUMN), "item-words"
    )
    item_themes = materialize(assign_themes(item_words, n_themes), "item-themes")
    themes_table = VersionedTable(items.sparkSession, f"{out}/themes")
    n_found = themes_table.full_refresh(describe_themes(item_themes)).n_rows
    log.info("stored %d themes in %s", n_found, themes_table.path)
    joined = item_themes.join(
        broadcast_if_small(themes_table.read(), n_found), "theme_no"
    )
    return joined.select("item_id", "theme_no", "theme_words", LABEL_COLUMN)
