"""Main-content extraction from web pages, using a recurrent block labeller.

A bidirectional LSTM labels each block using the whole page as context. A block is represented by its tag path
embedding, the mean embedding of its hashed words and a few structural features. See
Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import lstm
from cartlens.llm.html_blocks import Block, Page
from cartlens.llm.page_labels import (
    LABEL_MARKERS,
    UNKNOWN,
    SyntheticLayoutGenerator,
    label_from_markup,
)
from cartlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from cartlens.llm.shingles import hash_whitespace_tokens
from cartlens.llm.workers import map_column, broadcast_value

_WORD_BUCKETS = 4096
_PATH_SIZE = 24
_WORD_SIZE = 8
_SHAPE_SIZE = 12
_HIDDEN_SIZE = 32
# Minimum number of training pages a path token must appear on to get an embedding. Rarer tokens are ignored.
_MIN_PAGES = 3
_PAGES_PER_STEP = 24
# Per-step weight decay factor for word embeddings, so that only consistently predictive words retain weight.
_WORD_DECAY = 0.98


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on up to ``sample_pages`` real pages of at most ``sample_page_bytes``
    each, plus ``layouts`` synthetic pages. The size limit does not apply at inference time.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 200_000
    layouts: int = 2500
    epochs: int = 4
    rate: float = 0.01
    seed: int = 0


def _shape_features(page: Page) -> list[tuple]:
    """Compute per-block features: size, structure, relation to the previous block and surrounding non-link text."""
    features = []
    previous = None
    total_chars = max(page.prose_chars, 1)
    for block in page.blocks:
        element = block.element.block
        parent = element.parent or element
        grandparent = parent.parent or parent
        features.append(
            (
                len(block.text),
                element.depth,
                element.depth - block.fork,
                previous.depth - block.fork if previous else 0,
                parent.prose_chars,
                block.link_share,
                block.text[-1] in ".!?。",
                previous is not None and previous.parent is element.parent,
                previous is not None and previous.path == element.path,
                element.prose_chars / total_chars,
                parent.prose_chars / total_chars,
                grandparent.prose_chars / total_chars,
            )
        )
        previous = element
    return features


def _path_features(block: Block) -> list[str]:
    return [*block.element.path, f">{block.element.block.tag}"]


@dataclass(frozen=True)
class _BlockFeatures:
    """Block features for a batch of pages, concatenated in page order."""

    blocks_per_page: np.ndarray
    paths: Ragged
    words: Ragged
    shapes: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page], vocabulary: dict[str, int]) -> _BlockFeatures:
        blocks = [block for page in pages for block in page.blocks]
        paths = [
            sorted(
                vocabulary[token]
                for token in _path_features(block)
                if token in vocabulary
            )
            for block in blocks
        ]
        word_hashes = hash_whitespace_tokens(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        shapes = np.array(
            [shape for page in pages for shape in _shape_features(page)], np.float32
        ).reshape(-1, _SHAPE_SIZE)
        # The first five features are counts; log-scale and shift them to roughly the range of the others.
        shapes[:, :5] = np.log1p(shapes[:, :5]) * [0.5, 1, 1, 1, 0.3] - [
            2,
            1.5,
            0.5,
            0.5,
            1.5,
        ]
        return cls(
            np.array([len(page.blocks) for page in pages]),
            Ragged.of_rows(paths, np.int64),
            Ragged(
                (word_hashes.values % _WORD_BUCKETS).astype(np.int64),
                word_hashes.offsets,
            ),
            shapes,
        )

    def take(self, page_indices: np.ndarray) -> tuple[_BlockFeatures, np.ndarray]:
        """Return the features of the selected pages and the row indices of their blocks in this batch."""
        lengths = self.blocks_per_page[page_indices]
        rows = concat_ranges(
            lengths_to_offsets(self.blocks_per_page)[page_indices], lengths
        )
        return (
            _BlockFeatures(
                lengths, self.paths.take(rows), self.words.take(rows), self.shapes[rows]
            ),
            rows,
        )

    def word_weights(self) -> np.ndarray:
        return 1 / np.maximum(self.words.lengths, 1, dtype=np.float32)[:, None]


def _embedding_gradients(
    bags: Ragged, bag_grads: np.ndarray, num_embeddings: int
) -> np.ndarray:
    """Backpropagate the gradients of sum-pooled bags to the embedding table."""
    token_grads = np.repeat(bag_grads.T, bags.lengths, axis=1)
    return np.stack(
        [np.bincount(bags.values, column, num_embeddings) for column in token_grads],
        axis=1,
    )


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier, a few hundred kilobytes in size."""

    vocabulary: dict[str, int]
    parameters: lstm.Parameters

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Page, list[int]]],
        config: TrainingConfig = TrainingConfig(),
    ) -> BlockLabeller:
        """Train on pages with one label per block: 1 for main content, 0 for boilerplate and -1 for unknown."""
        pages = [page for page, _ in examples]
        rng = np.random.default_rng(config.seed)
        counts = Counter(
            token
            for page in pages
            for token in {
                token for block in page.blocks for token in _path_features(block)
            }
        )
        tokens = sorted(
            token
            for token, count in counts.items()
            if count >= _MIN_PAGES and token not in LABEL_MARKERS
        )
        parameters = lstm.init_parameters(
            _PATH_SIZE + _WORD_SIZE + _SHAPE_SIZE, _HIDDEN_SIZE, rng
        )
        parameters["paths"] = np.zeros((len(tokens), _PATH_SIZE), np.float32)
        parameters["words"] = np.zeros((_WORD_BUCKETS, _WORD_SIZE), np.float32)
        model = cls({token: index for index, token in enumerate(tokens)}, parameters)
        optimizer = lstm.Adam(parameters)

        features = _BlockFeatures.of(pages, model.vocabulary)
        labels = np.array(
            [label for _, page_labels in examples for label in page_labels]
        )
        order = np.concatenate(
            [rng.permutation(len(pages)) for _ in range(config.epochs)]
        )
        for start in range(0, len(order), _PAGES_PER_STEP):
            batch, rows = features.take(order[start : start + _PAGES_PER_STEP])
            optimizer.step(
                model._gradients(batch, labels[rows]),
                config.rate * min(2 - 2 * start / len(order), 1),
            )
            parameters["words"] *= _WORD_DECAY
        return model

    def _run(self, features: _BlockFeatures) -> lstm.ForwardPass:
        path_sums = features.paths.sums(
            self.parameters["paths"].take(features.paths.values, axis=0)
        )
        word_sums = features.words.sums(
            self.parameters["words"].take(features.words.values, axis=0)
        )
        inputs = np.hstack(
            [path_sums, word_sums * features.word_weights(), features.shapes]
        )
        return lstm.ForwardPass(self.parameters, inputs, features.blocks_per_page)

    def _gradients(
        self, features: _BlockFeatures, labels: np.ndarray
    ) -> lstm.Parameters:
        """Compute the gradients of the mean cross-entropy loss over labelled blocks."""
        forward = self._run(features)
        has_label = labels != UNKNOWN
        grads, input_grads = forward.gradients(
            (lstm.sigmoid(forward.logits) - labels)
            * has_label
            / max(has_label.sum(), 1)
        )
        path_grads, word_grads, _ = np.split(
            input_grads, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        grads["paths"] = _embedding_gradients(
            features.paths, path_grads, len(self.vocabulary)
        )
        grads["words"] = _embedding_gradients(
            features.words, word_grads * features.word_weights(), _WORD_BUCKETS
        )
        return grads

    def label(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return a boolean mask of the main-content blocks for each page."""
        features = _BlockFeatures.of(pages, self.vocabulary)
        is_main = self._run(features).logits > 0
        return [
            is_main[start:end]
            for start, end in pairwise(lengths_to_offsets(features.blocks_per_page))
        ]

    def extract(self, html_docs: Sequence[str | None]) -> list[str]:
        pages = [Page.parse(html) for html in html_docs]
        main_blocks = (
            compress(page.blocks, labels)
            for page, labels in zip(pages, self.label(pages))
        )
        return [" ".join(block.text for block in blocks) for blocks in main_blocks]

    def main_text(self, spark: SparkSession, html: Column | str) -> Column:
        """Return a column with each page's main-content blocks, joined by single spaces in document order.

        Pages that are null, empty or have no main content produce an empty string. Rows are processed independently,
        regardless of length or malformed markup, so duplicate rows and other columns need no special handling.
        """
        broadcast_model = broadcast_value(spark, self)

        def extract_main_text(html_docs: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.extract(html_docs.to_pylist()), pa.string()
            )

        return map_column(html, extract_main_text, "string")


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BlockLabeller:
    """Fit a model on synthetic layouts plus a sample of the ``html`` column, if any ``pages`` are eligible."""
    eligible = pages.select("html").where(
        F.octet_length("html").between(1, config.sample_page_bytes)
    )
    hashed = eligible.select(F.xxhash64("html").alias("lot"), "html")
    sample_keys = [
        key
        for (key,) in hashed.select("lot")
        .distinct()
        .orderBy("lot")
        .take(config.sample_pages)
    ]
    sample = [
        Page.parse(html)
        for _, html in sorted(
            hashed.where(F.col("lot").isin(*sample_keys)).distinct().collect()
        )
    ]

    block_words = (
        block.text.split()
        for page in sample
        for block in page.blocks
        if block.link_share < 0.5
    )
    generator = SyntheticLayoutGenerator(
        [word for words in block_words if len(words) >= 10 for word in words],
        config.seed,
    )
    examples = [
        (page, [label_from_markup(block) for block in page.blocks]) for page in sample
    ]
    return BlockLabeller.fit(
        examples + [generator.labelled_page() for _ in range(config.layouts)], config
    )
