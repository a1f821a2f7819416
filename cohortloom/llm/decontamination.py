"""Detect and remove benchmark text in training documents, using only built-in Spark functions.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. The benchmark's window hashes are broadcast, and every position in every document probes
that set without a shuffle: once for a full window, and for a shorter one only if an item of that
length starts with the word at that position. Only hash matches go on to be verified word by word
against the benchmark windows. A benchmark that exceeds the broadcast limit is processed in several
batches, with one corpus scan per batch.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.corpus import Corpus
from cohortloom.operators.joins import Lookup, union_all
from cohortloom.sources.locations import materialise

WINDOW_WORDS = 10
# Each hash takes about 50 bytes on every executor.
MAX_BROADCAST_HASHES = 2_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_CHUNK_WORDS = 256


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Add columns measuring each row's overlap with a benchmark of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or the entire item if shorter. A document
    word is a hit if it falls within any occurrence of a window. The new columns are ``n_words``,
    ``n_hit``, ``hit_words`` (zero-based positions), the sorted ``item_ids`` and ``contaminated``.

    Null and empty texts have no words, in either input. An item with a null id still matches but is
    omitted from ``item_ids``, and duplicate ids are listed once.
    """
    corpus = Corpus(docs)
    contamination = _find_contamination(corpus, benchmark, window, broadcast_hashes)
    return corpus.restore(
        corpus.rows.join(contamination, "doc"),
        n_words=F.col("n_words").cast("bigint"),
        n_hit=F.size("hit_words").cast("bigint"),
        hit_words=F.col("hit_words"),
        item_ids=F.col("item_ids"),
        contaminated=F.size("hit_words") > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return, unchanged, the rows in which ``with_contamination`` finds no hits."""
    corpus = Corpus(docs)
    contaminated = _find_contamination(
        corpus, benchmark, window, broadcast_hashes
    ).where(F.size("hit_words") > 0)
    return corpus.restore(
        corpus.rows.join(materialise(contaminated.select("doc")), "doc", "left_anti")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Remove words flagged by ``with_contamination`` and their trailing separators; keep all rows."""
    corpus = Corpus(docs)
    contaminated = _find_contamination(
        corpus, benchmark, window, broadcast_hashes
    ).where(F.size("hit_words") > 0)
    df = corpus.rows.join(
        materialise(contaminated.select("doc", "hit_words")), "doc", "left"
    )
    has_hits = F.col("hit_words").isNotNull()
    tokens = F.col("pieces")
    token_pattern = F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    df = df.withColumn(
        "pieces", F.when(has_hits, F.regexp_extract_all("text", token_pattern, 0))
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens) - 1), "hit_words"
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(F.transform(clean_positions, lambda pos: tokens[pos]), ""),
    )
    return corpus.restore(
        df, text=F.when(has_hits, cleaned_text).otherwise(F.col("text"))
    )


def _find_contamination(
    corpus: Corpus, benchmark: DataFrame, window: int, broadcast_hashes: int
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` and ``item_ids`` for each document."""
    windows = materialise(_build_benchmark_windows(benchmark, window))
    is_short = F.size("window") < window
    n_windows, n_short = windows.agg(F.count("*"), F.count_if(is_short)).first()
    # Short windows count twice because their first word's hash is also broadcast.
    n_batches = max(1, math.ceil((n_windows + n_short) / broadcast_hashes))
    positions = _explode_word_positions(corpus.rows, "doc", window)

    def find_batch_candidates(batch_id: int) -> DataFrame:
        batch_windows = windows.where(F.pmod("hash", n_batches) == batch_id)
        probes = _build_probes(
            positions, window, batch_windows.where(is_short) if n_short else None
        )
        return materialise(_find_candidate_windows(probes, batch_windows))

    # Batches run sequentially so that only one is broadcast at a time.
    candidates = union_all(map(find_batch_candidates, range(n_batches)))
    verified = Lookup(windows.drop("hash"), ["window"]).join_to(
        candidates.where(F.col("window").isNotNull()),
        "inner",
        spread_by=F.struct("doc", "place"),
    )
    hit_positions = F.sequence("place", F.col("place") + F.size("window") - 1)
    hits = verified.withColumn("hit_words", hit_positions).unionByName(
        candidates.where(F.col("place") == 0), allowMissingColumns=True
    )

    def merge_arrays(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )

    return hits.groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        merge_arrays("hit_words"),
        merge_arrays("item_ids"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``item_ids`` that contain it."""
    n_words = F.col("n_words")
    return (
        _explode_word_positions(benchmark, "item_id", window)
        .where(
            (n_words > 0) & (F.col("place") <= F.greatest(n_words - window, F.lit(0)))
        )
        .groupBy(
            _window_hash(window).alias("hash"),
            F.slice("words", F.col("here") + 1, window).alias("window"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _explode_word_positions(df: DataFrame, key_col: str, window: int) -> DataFrame:
    """Return one row per word, with its text position ``place`` and index ``here`` in ``words``.

    ``words`` is a chunk of the text, which bounds the row size for long texts. Chunks overlap so
    that every window fits within one. A text with no words still produces one row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    words = F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)
    last_idx = F.greatest(F.size("words") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_idx, F.lit(_CHUNK_WORDS)),
        lambda start: F.slice("words", start + 1, _CHUNK_WORDS + window - 1),
    )
    offsets = F.sequence(F.lit(0), F.least(last_idx, F.lit(_CHUNK_WORDS - 1)))
    return (
        df.select(key_col, words.alias("words"))
        .select(key_col, F.size("words").alias("n_words"), chunks.alias("stretches"))
        .select(
            key_col, "n_words", F.posexplode_outer("stretches").alias("no", "words")
        )
        .withColumn("here", F.explode(offsets))
        .withColumn("place", F.col("no") * _CHUNK_WORDS + F.col("here"))
    )


def _window_hash(length: int) -> Column:
    """Hash ``length`` words from index ``here``. Out-of-range words are null and are skipped."""
    return F.xxhash64(
        *(F.get("words", F.col("here") + offset) for offset in range(length))
    )


def _build_probes(
    positions: DataFrame, window: int, short_windows: DataFrame | None
) -> DataFrame:
    """Return a row per position and candidate ``length``, with that window's hash as ``probe``."""
    if short_windows is None:
        return positions.withColumns(
            {"length": F.lit(window), "probe": _window_hash(window)}
        )
    lengths_by_first_word = short_windows.groupBy(
        F.xxhash64(F.get("window", 0)).alias("opener")
    ).agg(F.array_append(F.collect_set(F.size("window")), window).alias("lengths"))
    # Hashing an array is equivalent to hashing its elements as separate arguments.
    return (
        positions.join(
            F.broadcast(lengths_by_first_word),
            _window_hash(1) == F.col("opener"),
            "left",
        )
        .withColumn("length", F.explode(F.coalesce("lengths", F.lit([window]))))
        .withColumn(
            "probe", F.xxhash64(F.slice("words", F.col("here") + 1, F.col("length")))
        )
    )


def _find_candidate_windows(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``window`` at each hash match, plus each text's position 0 to carry ``n_words``."""
    hashes = windows.select("hash")
    is_match = F.col("hash").isNotNull()
    words = F.when(is_match, F.slice("words", F.col("here") + 1, F.col("length")))
    return (
        probes.join(F.broadcast(hashes), F.col("probe") == F.col("hash"), "left")
        .where(is_match | (F.col("place") == 0))
        .select("doc", "n_words", "place", words.alias("window"))
    )
