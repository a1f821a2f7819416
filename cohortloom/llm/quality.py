"""Document quality scoring with a naive Bayes SVM trained on labelled documents.

Features are binary hashed n-grams: word unigrams and bigrams, and n-grams of up to six word
*shapes*. A shape encodes how a word starts and ends and whether it repeats the previous word, so
signals such as all caps, symbol noise and keyword stuffing generalise to unlabelled words and
languages.

Training uses a bounded sample of the labelled documents. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.hashing import mix64
from cohortloom.llm import nbsvm
from cohortloom.llm.batches import with_kernel_column
from cohortloom.llm.corpus import Corpus
from cohortloom.llm.words import WordSpans, compute_window_hashes
from cohortloom.sources.literal import literal_table

QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 32 << 20

_FEATURE_BITS = 20
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 4, 5, 6)

_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_BYTE_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        _LOWERCASE_BYTES + (ascii_uppercase + digits).encode(),
        b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
    ),
    np.uint8,
).astype(np.uint64)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    cost: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> nbsvm.Classifier:
    """Train a binary text classifier on the 0/1 ``labels``, joined to ``docs`` on ``doc_id``.

    The training set is a deterministic pseudo-random sample of at most ``max_examples`` whole
    documents totalling at most ``max_example_bytes`` of text. Null ids, labels other than 0 or 1,
    and ids with conflicting labels are dropped, and duplicate rows count once. Unless both classes
    are present, every text gets the same score.
    """
    numeric_id = F.col("doc_id").cast("bigint")
    valid_labels_df = (
        labels.select(numeric_id.alias("id"), F.col(label_col).cast("int").alias("y"))
        .where(F.col("y").isin(0, 1))
        .groupBy("id")
        .agg(F.min("y").alias("y"), F.max("y").alias("highest"))
        .where(F.col("y") == F.col("highest"))
    )
    hashed_df = Corpus(docs, id=numeric_id).rows.withColumn("draw", F.xxhash64("doc"))
    sizes_df = hashed_df.select(
        "id", "draw", F.octet_length("text").alias("n_bytes")
    ).distinct()
    candidates_df = (
        sizes_df.join(valid_labels_df, "id").orderBy("draw").limit(max_examples)
    )

    labels_by_hash = {}
    remaining_bytes = max_example_bytes
    for candidate in candidates_df.collect():
        if (candidate.n_bytes or 0) <= remaining_bytes:
            labels_by_hash[candidate.draw] = candidate.y == 1
            remaining_bytes -= candidate.n_bytes or 0

    sample_keys_df = literal_table(
        docs.sparkSession, zip(labels_by_hash), "draw bigint"
    )
    texts = (
        hashed_df.join(F.broadcast(sample_keys_df), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
    )
    sample = (
        with_kernel_column(texts, "features", _extract_feature_lists, "array<int>")
        .drop("text")
        .toArrow()
    )
    features_by_hash = dict(zip(sample["draw"].to_pylist(), sample["features"]))
    examples = [
        features_by_hash[doc_hash].values.to_numpy() for doc_hash in labels_by_hash
    ]
    return nbsvm.fit(
        examples, np.array([*labels_by_hash.values()], bool), 1 << _FEATURE_BITS, cost
    )


def with_quality(
    docs: DataFrame, classifier: nbsvm.Classifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score depends only on the document's full text. Null text is scored as an empty string.
    """
    corpus = Corpus(docs)
    return corpus.restore(
        _score_corpus(corpus, classifier),
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_low_quality(
    docs: DataFrame, classifier: nbsvm.Classifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which ``with_quality`` predicts 1, unchanged."""
    corpus = Corpus(docs)
    return corpus.restore(
        _score_corpus(corpus, classifier).where(F.col("score") >= threshold)
    )


def _score_corpus(corpus: Corpus, classifier: nbsvm.Classifier) -> DataFrame:
    return with_kernel_column(
        corpus.rows, "score", partial(_score_texts, classifier=classifier), "double"
    )


def _score_texts(texts: pa.Array, classifier: nbsvm.Classifier) -> np.ndarray:
    return classifier.probabilities(*_extract_features(texts), len(texts))


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    features, text_indices = _extract_features(texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), features.astype(np.int32))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids, concatenated in order, and their text indices."""
    words = WordSpans(texts)
    keys = []
    for hashes, ngram_sizes in (
        (words.hashes, _WORD_NGRAM_SIZES),
        (_hash_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for n in ngram_sizes:
            feature_ids = (
                compute_window_hashes(hashes, n) >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            packed_keys = words.owner[: len(feature_ids)] << _FEATURE_BITS | feature_ids
            keys.append(packed_keys[words.within_one_text(n)])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & ((1 << _FEATURE_BITS) - 1), keys >> _FEATURE_BITS


def _hash_word_shapes(words: WordSpans) -> np.ndarray:
    """Hash the shape of each word's first and last two bytes, plus a repeated-word flag."""
    shapes = np.zeros(len(words.starts), np.uint64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & words.within_one_text(2)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE[words.bytes[positions]]
    return mix64(shapes)
