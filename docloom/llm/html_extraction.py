"""Extract the main text of web pages using a graphical model over their DOM trees.

Each node has one of three states: frame (the enclosing page layout), content or boilerplate. States are scored from
the node's markup, its text and its parent's state. Belief propagation over the tree gives each text block's
probability of being content. As a result, a short line or link inside an article is kept, while a long paragraph in a
comment is dropped.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.batches import with_computed_columns
from docloom.llm.columns import sanitize_text
from docloom.llm.dom import Dom, NodeKind, normalize_whitespace
from docloom.llm.pieces import Pieces
from docloom.llm.tree_model import TreeModel, Trees
from docloom.operators.ordered import draw

FRAME, CONTENT, BOILERPLATE = range(3)

# Prior scores for (frame, content, boilerplate), which training adjusts.
_PRIOR_BY_KIND = {
    NodeKind.TEXT: (-20, 0, 0),
    NodeKind.PAGE: (0, -2, -6),
    NodeKind.FORM: (0, -14, 0),
    NodeKind.ARTICLE: (0, 6, 0),
    NodeKind.NAMED_CONTENT: (0, 2, 0),
    NodeKind.CHROME: (-30, -30, 0),
    NodeKind.NAMED_CHROME: (-12, -18, 0),
}
_PRIOR_BY_FEATURE = {
    "block_length": (0, 0.5, 0),
    "block_ends_sentence": (0, 0.3, 0),
    "link_share": (0, -1.5, 0),
    "prose_share": (4, 6, 0),
    "within_article": (0, 1, 0),
    "within_chrome": (-5, -5, 0),
}
_TRANSITION_PRIOR = [(0, -3, 0), (-12, 0, -5), (-12, -16, 0)]
PRIOR = TreeModel(
    np.array(
        [
            *(_PRIOR_BY_KIND.get(kind, (-1, 0, 0)) for kind in NodeKind),
            *_PRIOR_BY_FEATURE.values(),
        ],
        float,
    ),
    np.array(_TRANSITION_PRIOR, float),
)

_BOILERPLATE_KINDS = [NodeKind.CHROME, NodeKind.NAMED_CHROME, NodeKind.FORM]
_CONTENT_KINDS = [NodeKind.ARTICLE, NodeKind.NAMED_CONTENT]
_TYPICAL_BLOCK_CHARS = 40


def extract_main_text(
    pages: DataFrame, model: TreeModel = PRIOR, min_probability: float = 0.5
) -> DataFrame:
    """Add ``text`` (the space-joined content blocks of the full ``html``) and its length, ``n_chars``.

    Character references are decoded and whitespace within each block is collapsed. Pages that are null, empty or have
    no content yield empty text; malformed HTML is parsed on a best-effort basis. Rows are processed independently, so
    duplicates and empty input are supported. Other columns may be null and pass through, unless an output column has
    the same name.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        nodes = _NodeBatch(htmls.to_pylist())
        probabilities = model.marginals(nodes.trees, nodes.features(nodes.kinds))[
            :, CONTENT
        ]
        return {"text": nodes.joined(probabilities >= min_probability)}

    extracted = with_computed_columns(
        pages, sanitize_text("html"), extract_batch, "text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` label from the text inside ``article`` or ``main``, excluding boilerplate.

    The label is null for pages without this markup. Provides weak labels when no manual annotations are available.
    """

    def label_batch(htmls: pa.Array) -> dict:
        nodes = _NodeBatch(htmls.to_pylist())
        in_boilerplate = nodes.within(np.isin(nodes.kinds, _BOILERPLATE_KINDS))
        return {
            "main_text": nodes.joined(
                nodes.within(nodes.kinds == NodeKind.ARTICLE) & ~in_boilerplate
            )
        }

    labelled = with_computed_columns(
        pages, sanitize_text("html"), label_batch, "main_text string"
    )
    return labelled.withColumn("main_text", F.nullif("main_text", F.lit("")))


def sample_training_pages(
    pages: DataFrame, max_pages: int = 500, max_page_bytes: int = 256 << 10
) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages of at most ``max_page_bytes``, using a hash for reproducibility."""
    return draw(
        pages.filter(F.octet_length("html") <= max_page_bytes), "html", max_pages
    )


def train_extractor(
    labelled: DataFrame, regularization: float = 0.02, **sample_limits: int
) -> TreeModel:
    """Fit the model on ``html`` and ``main_text`` pairs, skipping rows where either is null.

    Only the pages selected by ``sample_training_pages`` under ``sample_limits`` are collected to the driver. Text
    blocks are labelled from the main text, and the states of other nodes are marginalized out. Each page is augmented
    with a copy whose content markup is masked, so the model learns not to rely on it. ``regularization`` is the
    per-page strength of the penalty for deviating from ``PRIOR``.
    """
    valid_pages = labelled.filter("main_text IS NOT NULL AND html IS NOT NULL")
    sanitized = valid_pages.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    sample = sample_training_pages(sanitized, **sample_limits).collect()
    if not sample:
        return PRIOR
    nodes = _NodeBatch([page.html for page in sample] * 2)
    allowed = nodes.allowed_states([page.main_text for page in sample] * 2)
    is_masked = np.isin(nodes.kinds, _CONTENT_KINDS) & (
        np.arange(len(allowed)) >= len(allowed) // 2
    )
    features = nodes.features(np.where(is_masked, NodeKind.BOX, nodes.kinds))
    return PRIOR.fitted(nodes.trees, features, allowed, regularization * len(sample))


class _NodeBatch:
    """DOM nodes for a batch of pages, stored as arrays."""

    def __init__(self, htmls: list[str]):
        self._dom = Dom(htmls)
        self._offsets = np.array(self._dom.page_offsets)
        self.kinds = np.array(self._dom.kinds, np.int8)
        self.trees = Trees(np.array(self._dom.parents), np.array(self._dom.depths))

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        subtree_mask = mask.copy()
        for nodes, parents in self.trees.levels:
            subtree_mask[nodes] |= subtree_mask[parents]
        return subtree_mask

    def features(self, kinds: np.ndarray) -> np.ndarray:
        """Build the feature matrix: one-hot node kind, followed by the features in ``_PRIOR_BY_FEATURE`` order."""
        is_block = kinds == NodeKind.TEXT
        block_chars = np.fromiter(map(len, self._dom.texts), float)
        ends_sentence = np.fromiter(
            (text.endswith((".", "!", "?")) for text in self._dom.texts), bool
        )
        sums = np.column_stack(
            [block_chars, block_chars - self._dom.link_chars, kinds == NodeKind.ARTICLE]
        )
        for nodes, parents in reversed(self.trees.levels):
            np.add.at(sums, parents, sums[nodes])
        chars, prose_chars, articles = sums.T
        _, page_prose_chars, page_articles = np.repeat(
            np.maximum(sums[self._offsets[:-1]], 1), np.diff(self._offsets), 0
        ).T
        # If an element wraps all of a page's articles, its class or id describes the page layout, not the element.
        is_chrome = (kinds == NodeKind.CHROME) | (kinds == NodeKind.NAMED_CHROME) & (
            articles < page_articles
        )
        feature_values = {
            "block_length": is_block
            * np.tanh(np.log((block_chars + 1) / _TYPICAL_BLOCK_CHARS)),
            "block_ends_sentence": ends_sentence,
            "link_share": (chars - prose_chars) / np.maximum(chars, 1),
            "prose_share": prose_chars / page_prose_chars,
            "within_article": self.within(kinds == NodeKind.ARTICLE),
            "within_chrome": self.within(is_chrome),
        }
        return np.column_stack(
            [
                np.eye(len(NodeKind))[kinds],
                *(feature_values[name] for name in _PRIOR_BY_FEATURE),
            ]
        )

    def allowed_states(self, main_texts: list[str]) -> np.ndarray:
        """Return a mask of the states consistent with each page's main text, allowing all if alignment fails."""
        allowed = np.ones((len(self.kinds), 3), bool)
        for main_text, start, stop in zip(main_texts, self._offsets, self._offsets[1:]):
            blocks = start + np.flatnonzero(self.kinds[start:stop] == NodeKind.TEXT)
            matched = _align_blocks_to_text(
                normalize_whitespace(main_text),
                [self._dom.texts[block] for block in blocks],
            )
            if matched is not None:
                allowed[blocks] = np.arange(3) == BOILERPLATE
                allowed[blocks[matched]] = np.arange(3) == CONTENT
        return allowed

    def joined(self, is_selected: np.ndarray) -> pa.Array:
        blocks = Pieces(pa.array(self._dom.texts, pa.string()), self._offsets)
        return blocks.without(~is_selected | (self.kinds != NodeKind.TEXT)).joined(" ")


def _align_blocks_to_text(text: str, blocks: list[str]) -> list[int] | None:
    """Return the indices, last first, of a subsequence of blocks that equals ``text`` when space-joined, or None.

    Multiple partial matches are tracked because a menu may start with the same words as the article.
    """
    words = text.split(" ") if text else []
    backpointers = {0: None}
    starts_by_word = defaultdict(list, {word: [0] for word in words[:1]})
    for index, block in enumerate(block.split(" ") for block in blocks):
        for start in list(starts_by_word[block[0]]):
            if (end := start + len(block)) not in backpointers and words[
                start:end
            ] == block:
                backpointers[end] = index, start
                starts_by_word["".join(words[end : end + 1])].append(end)
    if (end := len(words)) not in backpointers:
        return None
    indices = []
    while end:
        index, end = backpointers[end]
        indices.append(index)
    return indices
