"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from moodwire.llm.batches import map_values, sanitize_text
from moodwire.llm.block_features import featurize_blocks
from moodwire.llm.chain_crf import ChainCrf, ChainItem, fit_chain_crf
from moodwire.llm.html_blocks import LABEL_ATTRIBUTE
from moodwire.llm.page_layouts import generate_labelled_layouts


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 200,
    max_page_bytes: int = 256 << 10,
    n_layouts: int = 600,
) -> ChainCrf:
    """Train a CRF on a labelled sample of `pages` plus `n_layouts` synthetic pages.

    A page is labelled if it has `data-label` attributes or article markup recognized by
    `featurize_blocks`. The sample contains at most `max_pages` distinct labelled pages, each at
    most `max_page_bytes` long. It is independent of row order and may be empty.
    """
    html = col("html")
    candidates = pages.select(sanitize_text(pages[html_col]).alias("html")).filter(
        (octet_length(html) <= max_page_bytes)
        & html.rlike(f"<article|<main|{LABEL_ATTRIBUTE}")
    )
    sample = sample_pages(candidates, max_pages)
    return fit_chain_crf(
        list(_iter_labelled_items(page))
        for page in (*sample, *generate_labelled_layouts(n_layouts))
    )


def extract_main_text(html: Column | str, model: ChainCrf) -> Column:
    """Return the blocks of a full page that the model classifies as main text, one per line.

    Character references are decoded and whitespace within a block is collapsed to one space. NULL
    HTML and pages without main text give an empty string; malformed markup is parsed best-effort.
    The result depends only on the page, so duplicate rows and other columns have no effect.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, model) for page in pages.to_pylist()], pa.string()
        )

    return map_values(sanitize_text(html), extract_batch, "string")


def main_text(html: str, model: ChainCrf) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    blocks = featurize_blocks(html)
    context_scores = {
        c: model.score(sorted(c)) for c in {block.context for block in blocks}
    }
    scores = [
        context_scores[block.context] + model.score(block.traits) for block in blocks
    ]
    labels = model.viterbi(scores, [block.continues for block in blocks])
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def sample_pages(pages: DataFrame, n_pages: int) -> list[str]:
    """Return the `n_pages` distinct `html` values with the smallest hashes.

    The cutoff is computed from the hashes alone. Ranking the full pages would fetch `n_pages` of
    them from every partition.
    """
    hashed_pages = pages.select(xxhash64("html").alias("draw"), "html")
    smallest_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(n_pages)
    )
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    sample = hashed_pages.filter(col("draw") <= lit(cutoff)).distinct()
    return [row.html for row in sorted(sample.collect())]


def _iter_labelled_items(html: str) -> Iterator[ChainItem]:
    for block in featurize_blocks(html):
        if block.label is not None:
            yield ChainItem(
                [*sorted(block.context), *block.traits], block.continues, block.label
            )
