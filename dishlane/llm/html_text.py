"""Extract the main text of web pages by tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios").

An article's paragraphs share the same tag path from the root, and that path has high text and punctuation counts per
block. These features are fused into one score per path. Scores are smoothed over the path tree so that an article's
paragraphs also boost its headings, lists and tables. Paths that score close to the maximum are selected.
"""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.llm.documents import Columns, annotate
from dishlane.llm.html_blocks import HEADINGS, Block, parse_blocks
from dishlane.llm.tag_paths import PathTree, TagPath

THRESHOLD = 0.5

# Mean block length at which a path's text gets half weight. Shorter blocks are likely to be labels.
_HALF_WEIGHT_CHARS = 40
# Link density at which a path's score is halved.
_HALF_WEIGHT_LINK_DENSITY = 0.6
# Lower bound on the best score. Any content text reaches it, but boilerplate does not.
_MIN_BEST_SCORE = 0.05


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, extracted from ``html`` by :func:`extract_page_text`, and its code point count as ``n_chars``.

    All rows are preserved, including duplicates, and empty input yields empty output. Null, empty or boilerplate-only
    HTML yields an empty string. Pages are parsed in full regardless of length or depth, and tied paths are all
    selected. Other columns pass through; an existing ``text`` or ``n_chars`` column is overwritten.
    """
    extracted = annotate(
        pages.withColumn("text", F.col("html")),
        partial(_extract_batch, threshold),
        "text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_batch(threshold: float, pages: pa.Array) -> Columns:
    return {
        "text": pa.array(
            [extract_page_text(html, threshold) for html in pages.to_pylist()],
            pa.string(),
        )
    }


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks whose smoothed score is at least ``threshold`` times the best, joined by blank lines."""
    elements, blocks = parse_blocks(html)
    tree = PathTree(elements, blocks)
    path_scores = compute_smoothed_scores(tree.paths)
    scores = _propagate_scores_to_headings(
        [path_scores[path] for path in tree.of_blocks], blocks, tree
    )
    cutoff = threshold * max([_MIN_BEST_SCORE, *scores])
    return "\n\n".join(
        block.text for block, score in zip(blocks, scores) if score >= cutoff
    )


def compute_fused_score(path: TagPath) -> float:
    """Score a path by the geometric mean of its non-link text length and punctuation count.

    The score is discounted when blocks have little of either. It is normalized per container so that many short
    comments do not add up to the score of an article.
    """
    if not (text_chars := path.chars - path.link_chars) > 0:
        return 0.0
    text_ratio = text_chars / path.n_blocks
    punct_ratio = path.marks / path.n_blocks
    discount = (
        text_ratio
        / (text_ratio + _HALF_WEIGHT_CHARS)
        * (punct_ratio + 0.5)
        / (punct_ratio + 1)
    )
    return (
        (1 + math.sqrt(text_chars * (path.marks + 1)) * discount / path.n_holders)
        * path.weight
        * path.pull
    )


def compute_retention_weight(path: TagPath) -> float:
    """Return the fraction of its neighborhood score that a path retains, which is low for boilerplate or link lists."""
    return path.weight / (
        1 + (path.link_chars / max(path.chars, 1) / _HALF_WEIGHT_LINK_DENSITY) ** 8
    )


def compute_smoothed_scores(paths: list[TagPath]) -> dict[TagPath, float]:
    """Return, for each path, a weighted sum of all fused scores, scaled by the path's retention weight.

    Each score is weighted by the product of the ``flow`` values between the two paths. One bottom-up pass and one
    top-down pass compute all of the sums.
    """
    subtree_scores = {path: compute_fused_score(path) for path in paths}
    for path in reversed(paths[1:]):
        subtree_scores[path.parent] += path.flow * subtree_scores[path]
    total_scores = dict(subtree_scores)
    for path in paths[1:]:
        total_scores[path] += path.flow * (
            total_scores[path.parent] - path.flow * subtree_scores[path]
        )
    return {path: total_scores[path] * compute_retention_weight(path) for path in paths}


def _propagate_scores_to_headings(
    scores: list[float], blocks: list[Block], tree: PathTree
) -> list[float]:
    """Score each heading from the best block in its section. An ``h1`` section may extend beyond its container."""
    smoothed = list(scores)
    section_ends = dict.fromkeys(HEADINGS, len(blocks))
    for idx in reversed(range(len(blocks))):
        heading, path = blocks[idx].element, tree.of_blocks[idx]
        if heading.tag not in HEADINGS:
            continue
        end = (
            section_ends["h1"]
            if heading.tag == "h1"
            else min(section_ends[heading.tag], tree.end_of_scope(heading) + 1)
        )
        if idx + 1 < end:
            best_idx = max(range(idx + 1, end), key=scores.__getitem__)
            inherited = scores[best_idx] * min(
                1.0, compute_retention_weight(path) / tree.of_blocks[best_idx].weight
            )
            smoothed[idx] = (
                max(inherited, scores[idx]) if heading.tag == "h1" else inherited
            )
        section_ends.update((tag, idx) for tag in HEADINGS if tag >= heading.tag)
    return smoothed
