"""Main-text extraction from web pages: boosted trees score every DOM node, and a decoder selects a single subtree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import to_list_array, map_texts, slice_batches
from orderlake.llm.boosting import BoostedTrees, fit_trees
from orderlake.llm.columns import sanitize_text
from orderlake.llm.dom_features import Forest
from orderlake.llm.shipping import ship_package

# Sample weights for labels inferred from text density, and for examples whose semantic markup is masked out.
_WEAK_LABEL_WEIGHT = 0.5
_UNMARKED_WEIGHT = 0.3


def fit_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    max_pages: int = 600,
    nodes_per_page: int = 64,
) -> BoostedTrees:
    """Fit the extractor on up to ``max_pages`` pages, stratified by layout, using up to ``nodes_per_page`` nodes each.

    Labels come from the ``main_text`` column where it is given and non-null, and otherwise from the page's markup
    (``article``, ``nav``, classes such as ``comments``). Each node yields two examples, one with that markup masked
    out, so that the model generalizes to pages without semantic markup.
    """
    ground_truth = F.lit(None).cast("string") if main_text is None else F.col(main_text)
    pages = pages.select(
        F.xxhash64(sanitize_text("html")).alias("draw"),
        sanitize_text("html").alias("html"),
        ground_truth.alias("known"),
    )
    sample = pages.join(F.broadcast(_sample_by_layout(pages, max_pages)), "draw")
    sample = sample.groupBy("draw").agg(
        F.first("html").alias("html"), F.max("known").alias("known")
    )

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            for page in batch.to_pylist():
                if len(
                    rows := _build_training_examples(
                        page["html"], page["known"], nodes_per_page
                    )
                ):
                    yield pa.record_batch({"example": to_list_array(rows)})

    ship_package(pages.sparkSession)
    table = sample.mapInArrow(generate_examples, "example array<float>").toArrow()
    if not len(table):
        return BoostedTrees([])
    rows = (
        table["example"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    rows = rows[np.lexsort(rows.T)]
    return fit_trees(
        rows[:, 2:], rows[:, 0], rows[:, 1], trees=24, depth=5, rate=0.5, ridge=0.3
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main text from ``html`` without a shuffle. Returns ``page_id``, ``url``, ``text`` and ``n_chars``.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null,
    empty and boilerplate-only pages yield an empty string. Long, deeply nested and malformed pages are parsed in full.
    Nodes that score exactly zero are dropped. There is one output row per input row, with its id and URL unchanged.
    Empty input gives an empty result.
    """

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        forest = Forest(html.to_pylist())
        return [
            pa.array(
                forest.main_texts(forest.decode(model.margins(forest.features()))),
                pa.string(),
            )
        ]

    extracted = map_texts(
        pages.select("page_id", "url", "html"),
        extract_batch,
        "text string",
        column="html",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _sample_by_layout(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample page hashes round-robin across layouts, where a layout is a page's set of tags.

    Pre-aggregating into hash buckets limits each layout's window partition to ``max_pages`` rows.
    """
    tags = F.array_distinct(F.regexp_extract_all("html", F.lit("<([a-zA-Z]+)")))
    buckets = pages.groupBy(
        F.xxhash64(F.sort_array(tags)).alias("layout"), F.pmod("draw", F.lit(max_pages))
    )
    rank_in_layout = (
        F.row_number().over(Window.partitionBy("layout").orderBy("draw")).alias("turn")
    )
    ranked = buckets.agg(F.min("draw").alias("draw")).select("draw", rank_in_layout)
    return ranked.orderBy("turn", "draw").limit(max_pages).select("draw")


def _build_training_examples(
    html: str, ground_truth: str | None, max_nodes: int
) -> np.ndarray:
    """Return ``[label, weight, *features]`` rows for a sample of the page's nodes, with and without markup."""
    forest = Forest([html])
    if ground_truth is None:
        labels, from_markup = forest.suggested_labels()
        weights = np.where(from_markup, 1, _WEAK_LABEL_WEIGHT)
    else:
        labels = forest.known_labels([set(ground_truth.split("\n\n"))])
        weights = np.ones(len(forest.nodes))
    sampled_nodes = np.random.default_rng(len(html)).permutation(
        np.flatnonzero(forest.has_text)
    )[:max_nodes]
    examples = np.column_stack([labels, weights, forest.features()])
    masked_examples = np.column_stack(
        [labels, _UNMARKED_WEIGHT * weights, forest.features(with_markup=False)]
    )
    return np.vstack([examples[sampled_nodes], masked_examples[sampled_nodes]]).astype(
        np.float32
    )
