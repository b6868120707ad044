"""Main text extraction from web pages by sequence labelling of blocks (Leonhardt et al., 2020).

A page is represented as a sequence of leaf text blocks. Each block's features are its tag path, a
hashed bag of words, and size and position statistics. A bidirectional LSTM labels each block in the
context of the whole page, so it can keep a one-word paragraph and drop a long reader comment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, compress
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, pmod, xxhash64

from bomcast.llm.batches import (
    TokenizedChunk,
    map_chunks,
    lengths_to_offsets,
    sanitize_text,
)
from bomcast.llm.html_blocks import BITS, BOILERPLATE_BITS, CONTENT_BITS, Block, Page
from bomcast.llm.html_layouts import MAIN_CONTENT_MARKER, SyntheticPageGenerator
from bomcast.llm.lstm import UNLABELLED, BiLstm

WORD_BUCKETS = 128

_BLOCK_BATCH_SIZE = 4096
_DEFINITE_BOILERPLATE_BITS = (
    BITS["nav"] | BITS["footer"] | BITS["aside"] | BITS["advert"]
)


def _subtree_indices(page: Page, root_index: int) -> set[int]:
    """Return the indices of an element and all its descendants."""
    indices = {root_index}
    for element in page.elements[root_index:]:
        if element.parent in indices:
            indices.add(element.number)
    return indices


def _describe_blocks(
    page: Page,
) -> Iterator[tuple[str, tuple[int, ...], tuple[float, ...]]]:
    """Yield each block's text, bitmasks (element, landmark and path) and numeric features.

    The features use two counts of non-link characters per element: ``subtree_chars`` covers its
    whole subtree, and ``local_chars`` covers its direct text and that of its child paragraphs.
    """
    elements = page.elements
    subtree_chars, local_chars, link_chars = ([0] * len(elements) for _ in range(3))
    for block in page.blocks:
        element = block.element
        non_link_chars = max(len(block.text) - block.linked, 0)
        subtree_chars[element.number] += non_link_chars
        link_chars[element.number] += block.linked
        local_chars[
            element.parent if element.own & BITS["p"] else element.number
        ] += non_link_chars
    top_candidate = max(range(len(elements)), key=local_chars.__getitem__)
    candidate_subtree = _subtree_indices(page, top_candidate)
    landmark_subtree = _subtree_indices(page, elements[top_candidate].landmark)
    for element in elements[:0:-1]:
        subtree_chars[element.parent] += subtree_chars[element.number]
        link_chars[element.parent] += link_chars[element.number]
    non_boilerplate_bits = reduce(
        or_, (elem.own for elem in elements if not elem.path & BOILERPLATE_BITS)
    )
    total_chars, prev_depth = subtree_chars[0] + 1, 0
    for block in page.blocks:
        element = block.element
        parent = block.element.parent
        numeric_features = (
            1,
            min(math.log(len(block.text)), 7) / 2 - 2,
            min(block.linked / len(block.text), 1),
            link_chars[parent] / (link_chars[parent] + subtree_chars[parent] + 1),
            block.text[-1] in ".!?。",
            min(block.climbed, 4) / 2,
            min(element.depth - prev_depth + block.climbed, 4) / 2,
            block.climbed > 1,
            subtree_chars[element.number] / total_chars,
            subtree_chars[parent] / total_chars,
            subtree_chars[elements[parent].parent] / total_chars,
            subtree_chars[element.landmark] / total_chars,
            local_chars[parent] / total_chars,
            element.number in candidate_subtree,
            element.number < top_candidate,
            element.number in landmark_subtree,
            bool(non_boilerplate_bits & CONTENT_BITS),
            bool(non_boilerplate_bits & ~element.path & BITS["article"]),
            bool(element.path & BOILERPLATE_BITS),
            bool(elements[element.landmark].own & BOILERPLATE_BITS),
        )
        prev_depth = element.depth
        yield block.text, (
            element.own,
            elements[element.landmark].own,
            element.path,
        ), numeric_features


def iter_block_features(pages: list[Page]) -> Iterator[np.ndarray]:
    """Yield feature matrices of bounded size, with one row per block in page order."""
    for batch in batched(
        (block for page in pages for block in _describe_blocks(page)), _BLOCK_BATCH_SIZE
    ):
        texts, bitmasks, numeric_features = zip(*batch)
        tag_features = (
            np.array(bitmasks)[:, :, None] & np.array(list(BITS.values())) > 0
        )
        words = TokenizedChunk.of(
            pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts)))
        )
        bucket_indices = words.row * WORD_BUCKETS + (
            words.hashes() % WORD_BUCKETS
        ).astype(np.int64)
        word_counts = np.bincount(
            bucket_indices, minlength=len(texts) * WORD_BUCKETS
        ).reshape(len(texts), -1)
        term_freqs = word_counts / (word_counts.sum(axis=1, keepdims=True) + 4)
        yield np.hstack(
            (tag_features.reshape(len(texts), -1), term_freqs, numeric_features),
            dtype=np.float32,
        )


def _label_by_markup(page: Page) -> list[int]:
    """Label the blocks with unambiguous markup, if the page has exactly one article element."""
    article_indices = [
        element.number for element in page.elements if element.tag == "article"
    ]
    if len(article_indices) != 1:
        return [UNLABELLED] * len(page.blocks)

    def label_block(block: Block) -> int:
        if (
            block.element.path
            & _DEFINITE_BOILERPLATE_BITS
            & ~page.elements[article_indices[0]].path
        ):
            return 0
        is_plain_text = (
            block.element.own in (BITS["p"], BITS["h1"]) and not block.linked
        )
        return (
            1
            if is_plain_text and block.element.parent == article_indices[0]
            else UNLABELLED
        )

    return list(map(label_block, page.blocks))


def generate_labelled_page(generator: SyntheticPageGenerator) -> tuple[Page, list[int]]:
    """Generate a synthetic page and the label of each of its blocks."""
    page = Page(generator.page())
    labels = [int(MAIN_CONTENT_MARKER in block.text) for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.replace(MAIN_CONTENT_MARKER, "")
    return page, labels


def train_labeller(
    sample_htmls: list[str], num_synthetic_pages: int = 3000, epochs: int = 7
) -> BiLstm:
    """Train a labeller on synthetic pages and on crawled pages partially labelled from markup."""
    crawled_pages = list(map(Page, sample_htmls))
    words = [
        word
        for page in crawled_pages
        for block in page.blocks
        for word in block.text.split()
    ]
    generator = SyntheticPageGenerator(words, seed=0)
    examples = [(page, _label_by_markup(page)) for page in crawled_pages]
    examples += [generate_labelled_page(generator) for _ in range(num_synthetic_pages)]
    pages, labels = zip(
        *(example for example in examples if set(example[1]) - {UNLABELLED})
    )
    features = np.concatenate(list(iter_block_features(pages)))
    features_by_page = np.split(features, np.cumsum(list(map(len, labels)))[:-1])
    labeller = BiLstm(features.shape[1])
    labeller.fit(list(zip(features_by_page, map(np.array, labels))), epochs)
    return labeller


def fit_labeller(
    pages: DataFrame, max_pages: int = 64, max_page_chars: int = 50_000
) -> BiLstm:
    """Train on up to ``max_pages`` hash-sampled pages of at most ``max_page_chars`` characters.

    The limits apply to training only. Training is deterministic for a given input. If the sample is
    empty, the model is trained on synthetic pages alone.
    """
    short_pages = pages.select(sanitize_text("html")).filter(
        length("html").between(1, max_page_chars)
    )
    # Downsample first so that each partition does not send a full sample of its own.
    sample_modulus = pages.count() // (8 * max_pages) + 1
    downsampled = short_pages.filter(
        pmod(xxhash64("html"), sample_modulus) == 0
    ).distinct()
    sample = downsampled.orderBy(xxhash64("html")).take(max_pages)
    return train_labeller([row.html for row in sample])


def predict_main_texts(labeller: BiLstm, htmls: list[str]) -> list[str]:
    """Return each page's predicted main content blocks, joined by spaces."""
    pages = list(map(Page, htmls))
    lengths = np.array([len(page.blocks) for page in pages])
    if not lengths.any():
        return [""] * len(pages)
    embeddings = np.concatenate(
        [labeller.embed(features) for features in iter_block_features(pages)]
    )
    content_masks = np.split(
        labeller.logits(embeddings, lengths) > 0, lengths_to_offsets(lengths)[1:-1]
    )
    return [
        " ".join(block.text for block in compress(page.blocks, mask))
        for page, mask in zip(pages, content_masks)
    ]


def _extract_chunk(
    labeller: BiLstm, ids: pa.Array, urls: pa.Array, htmls: pa.Array
) -> list:
    texts = predict_main_texts(labeller, htmls.to_pylist())
    return [ids, urls, texts, list(map(len, texts))]


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Map each (page_id, url, html) row to (page_id, url, text, n_chars), without a shuffle.

    The full HTML is parsed and every block is labelled. The text is empty if the HTML is null or
    has no main content. IDs and URLs are passed through, including nulls and duplicates.
    """
    key_cols = col("page_id").cast("long"), col("url").cast("string")
    sanitized_pages = pages.select(*key_cols, sanitize_text("html"))
    schema = "page_id long, url string, text string, n_chars long"
    return map_chunks(sanitized_pages, partial(_extract_chunk, labeller), schema)
