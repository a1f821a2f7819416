"""Deduplicate long repeated passages by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk along these edges. Repeated walks are found in four steps, each using aggregations and joins:

1. Most edges occur once and need not be shuffled. Equal windows have the same *minimiser*, their
   n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003). Only spans whose minimisers
   occur more than once are kept as candidate walks, which never misses a repeated window.
2. Grouping the walks' edges finds the *junctions*: edges with multiple predecessors or successors.
3. Joining the junctions back splits each walk into maximal nonbranching paths. Two walks share a
   path either entirely or not at all, so a passage of any length becomes one row per occurrence.
4. The source words of each occurrence are hashed with SHA-256. Only occurrences with equal digests
   count as duplicates, so an edge hash collision can never cause a word to be removed.

Counts are pre-aggregated before every shuffle and hot keys are salted, so a passage may appear in
any number of documents. Occurrences are compared only with the first one, never pairwise.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortloom.llm import de_bruijn
from cohortloom.llm.batches import map_texts, with_kernel_column
from cohortloom.llm.corpus import DOC_KEY_TYPE, Corpus, extract_doc_id
from cohortloom.operators.joins import salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

WINDOW_WORDS = 20


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace and compared exactly. "Earlier" means in a previous
    document or at a lower offset in the same one, and is evaluated on the input before any removal.
    Each word is removed with its trailing whitespace; all other bytes are preserved.

    Every row is returned with its new ``text``, its original ``n_words`` and ``n_removed``. Null,
    empty and short texts are unchanged. Duplicate rows do not count as earlier than each other.
    """
    corpus = Corpus(docs)
    spans = (
        _find_repeat_occurrences(corpus, window)
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("spans"))
    )
    deduplicated = with_kernel_column(
        corpus.rows.join(spans, "doc", "left"),
        "cut",
        de_bruijn.without_spans,
        "text binary, n_words bigint, n_removed bigint",
        "spans",
    )
    return corpus.restore(
        deduplicated,
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the spans that ``remove_repeated_spans`` removes, each with its first occurrence.

    One row per later occurrence of a nonbranching path: ``doc_id``, ``start`` (zero-based word
    offset), ``n_words``, ``source_doc_id`` and ``source_start``. Consecutive paths overlap by
    ``window - 1`` words.
    """
    return (
        _find_repeat_occurrences(Corpus(docs), window)
        .distinct()
        .select(
            extract_doc_id(F.col("doc")).alias("doc_id"),
            "start",
            "n_words",
            extract_doc_id(F.col("source.doc")).alias("source_doc_id"),
            F.col("source.start").alias("source_start"),
        )
    )


def _find_repeat_occurrences(corpus: Corpus, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window must have at least two words")
    spark = corpus.rows.sparkSession

    def compact_graph() -> DataFrame:
        walks = materialise_with_cleanup(
            spark, partial(_find_candidate_walks, corpus, window)
        )
        return _build_nonbranching_paths(walks, window)

    occurrences = materialise_with_cleanup(spark, compact_graph)
    position = F.struct("doc", "start")
    repeated_paths = materialise(
        occurrences.groupBy("path")
        .agg(F.count("*").alias("count"), F.min(position).alias("source"))
        .where(F.col("count") > 1)
    )
    with_source = salted_join(
        occurrences,
        repeated_paths.drop("count"),
        ["path"],
        "inner",
        counts=repeated_paths,
        spread_by=position,
    )
    return with_source.where(position != F.col("source")).drop("path")


def _find_candidate_walks(corpus: Corpus, window: int) -> DataFrame:
    """Return the document spans that may contain a window occurring more than once."""
    texts = corpus.rows.select("doc", "text", F.xxhash64("doc").alias("holder"))
    minimisers = map_texts(
        texts.drop("doc"),
        partial(de_bruijn.minimisers, window=window),
        "key bigint, holder bigint",
    )
    repeated_keys = materialise(
        minimisers.groupBy("key").count().where(F.col("count") > 1)
    )
    keys_per_text = _group_occurrences_by_text(repeated_keys, minimisers).agg(
        F.collect_set("key").alias("repeated")
    )
    return map_texts(
        texts.join(materialise(keys_per_text), "holder"),
        partial(de_bruijn.walks, window=window),
        f"doc {DOC_KEY_TYPE}, start int, text binary",
    )


def _build_nonbranching_paths(walks: DataFrame, window: int) -> DataFrame:
    """Split the walks at the graph's junctions. Identical walks contribute their edges only once."""
    walks = walks.withColumn("holder", F.xxhash64("text"))
    distinct_walks = materialise(walks.groupBy("holder", "text").count())
    edges = map_texts(
        distinct_walks.drop("count"),
        partial(de_bruijn.edges, window=window),
        "key bigint, holder bigint, before bigint, after bigint",
    )
    junctions = materialise(
        edges.groupBy("key")
        .agg(
            F.count("*").alias("count"),
            (F.min("before") != F.max("before")).alias("is_merge"),
            (F.min("after") != F.max("after")).alias("is_fork"),
        )
        .where(F.col("is_merge") | F.col("is_fork"))
    )
    junctions_per_walk = _group_occurrences_by_text(junctions, edges).agg(
        F.collect_set(F.when(F.col("is_merge"), F.col("key"))).alias("merges"),
        F.collect_set(F.when(F.col("is_fork"), F.col("key"))).alias("forks"),
    )
    walk_counts = distinct_walks.groupBy("holder").agg(F.sum("count").alias("count"))
    return map_texts(
        salted_join(
            walks,
            junctions_per_walk,
            ["holder"],
            "left",
            counts=walk_counts,
            spread_by="doc",
        ),
        partial(de_bruijn.paths, window=window),
        f"path binary, doc {DOC_KEY_TYPE}, start int, n_words int",
    )


def _group_occurrences_by_text(
    key_counts: DataFrame, occurrences: DataFrame
) -> GroupedData:
    """Keep occurrences of the keys in ``key_counts`` and group them by their containing text."""
    matched = salted_join(
        occurrences,
        key_counts.drop("count"),
        ["key"],
        "inner",
        counts=key_counts,
        spread_by="holder",
    )
    return matched.groupBy("holder")
