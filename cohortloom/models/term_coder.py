"""Suggest coded terms for free-text symptoms, based on manually coded records.

A text seen in training gets its most frequent code. An unseen text is split into character
n-grams, which are robust to typos and added remarks. Each n-gram votes for its most frequent code,
weighted by how reliably it predicted that code. The model consists of two tables, and both
training and inference use only joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise
from cohortloom.sources.store import TableStore

MODEL = "term_coder_model"
REPORT = "term_coder_agreement"
TRAINING_CUTOFF = datetime(2022, 1, 1)

NGRAM_LENGTHS = (3, 5)
# Added to each n-gram's document frequency, so that an n-gram seen once carries little weight.
VOTE_SMOOTHING = 2


def _char_ngrams(text: Column) -> Column:
    """Return the text's distinct character n-grams, with word boundaries normalised to one space."""
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    ngrams = (
        F.regexp_extract_all(normalised, F.lit(f"(?=(.{{{length}}}))"))
        for length in NGRAM_LENGTHS
    )
    return F.array_distinct(F.concat(*ngrams))


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per text and ``gram``, with a null gram for a text that has no n-grams.

    Repartitions first, because Spark would size the tasks by the much smaller pre-explode input.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(n_partitions).withColumn(
        "gram", F.explode_outer(_char_ngrams(F.col("raw_text")))
    )


def _select_top_voted_codes(votes: DataFrame, key: str) -> DataFrame:
    """Return each key's top ``code``, its ``votes`` and the ``total``; ties break by code point."""
    best = F.min(F.struct((-F.col("votes")).alias("rank"), "code", "votes"))
    return (
        votes.groupBy(key)
        .agg(best.alias("best"), F.sum("votes").alias("total"))
        .select(key, "best.code", "best.votes", "total")
    )


@dataclass(frozen=True)
class TermCoder:
    """A model holding the most frequent code per known text, per n-gram and overall."""

    texts: DataFrame
    grams: DataFrame
    commonest_code: str | None

    @classmethod
    def train(cls, labelled: DataFrame) -> TermCoder:
        """Train the model on rows of ``raw_text`` and ``code``."""
        text_votes = materialise(
            labelled.groupBy("raw_text", "code").agg(F.count("*").alias("votes"))
        )
        texts = _select_top_voted_codes(text_votes, "raw_text")
        # Count each distinct text once, because unseen texts resemble rare texts, not common ones.
        text_ngrams = _explode_ngrams(texts).where(F.col("gram").isNotNull())
        ngram_votes = text_ngrams.groupBy("gram", "code").agg(
            F.count("*").alias("votes")
        )
        reliability = F.col("votes") / (F.col("total") + VOTE_SMOOTHING)
        # Integer weights make sums order-independent, which keeps tie-breaking deterministic.
        weight = F.ceil(1_000_000 * reliability**3)
        ngrams = _select_top_voted_codes(ngram_votes, "gram").select(
            "gram", "code", weight.alias("votes")
        )
        code_counts = text_votes.groupBy("code").agg(F.sum("votes").alias("votes"))
        most_frequent = code_counts.orderBy(F.desc("votes"), "code").first()
        return cls(texts, ngrams, most_frequent and most_frequent.code)

    def save(self, store: TableStore) -> None:
        """Replace the stored model."""

        def write_tables(path: str) -> None:
            self.texts.write.parquet(f"{path}/texts")
            self.grams.write.parquet(f"{path}/grams")

        store.publish(MODEL, write_tables, commonest_code=self.commonest_code)

    @classmethod
    def load(cls, store: TableStore) -> TermCoder:
        """Load the latest stored model."""
        version = store.current(MODEL)
        spark = store.folder.spark
        texts, ngrams = (
            spark.read.parquet((version.folder / t).path) for t in ("texts", "grams")
        )
        return cls(texts, ngrams, version.notes["commonest_code"])

    def suggest(self, df: DataFrame) -> DataFrame:
        """Return ``seen``, ``suggestion`` and ``confidence`` for each distinct ``raw_text``.

        The confidence is the suggestion's share of the votes. An unseen text with no known n-grams
        falls back to the most frequent code, with a confidence of 0.
        """
        texts = df.select("raw_text").distinct()
        seen = texts.join(self.texts, "raw_text")
        unseen = texts.join(self.texts, "raw_text", "left_anti")
        votes = (
            Lookup(self.grams, ["gram"])
            .join_to(_explode_ngrams(unseen), "left", spread_by="raw_text")
            .groupBy("raw_text", "code")
            .agg(F.zeroifnull(F.sum("votes")).alias("votes"))
        )
        predicted = _select_top_voted_codes(votes, "raw_text").withColumn(
            "seen", F.lit(False)
        )
        return predicted.unionByName(seen.withColumn("seen", F.lit(True))).select(
            "raw_text",
            "seen",
            F.coalesce("code", F.lit(self.commonest_code)).alias("suggestion"),
            F.when(
                F.lit(self.commonest_code is not None),
                F.zeroifnull(F.try_divide("votes", "total")),
            ).alias("confidence"),
        )


def agreement(labelled: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Compute the share of rows whose suggestion matches the manual code, grouped by ``seen``."""
    match_count = F.when(
        F.col("code") == F.col("suggestion"), F.col("count")
    ).otherwise(0)
    return (
        labelled.groupBy("raw_text", "code")
        .count()
        .join(suggestions, "raw_text")
        .groupBy("seen")
        .agg(F.sum("count").alias("n_rows"), F.sum(match_count).alias("n_agreeing"))
        .withColumn("agreement", F.col("n_agreeing") / F.col("n_rows"))
    )


def term_coder(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trained_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on records entered before the cutoff and suggest a code for every text entered since.

    Also stores the model and its agreement with the manual codes of the later records.
    """
    store = TableStore.open(spark, data_dir, store_dir)
    records = Delivery(spark, data_dir)["symptom_history"].where(F.col("saterm") != "")
    records = records.withColumns(
        {"raw_text": F.upper("saterm"), "code": F.upper("samodify")}
    )
    is_coded = F.col("samodify") != ""
    is_before_cutoff = F.col("entered_at") < F.lit(trained_before.isoformat()).cast(
        "timestamp_ntz"
    )

    TermCoder.train(records.where(is_before_cutoff & is_coded)).save(store)
    suggestions = store.write(
        "term_coder", TermCoder.load(store).suggest(records.where(~is_before_cutoff))
    )
    store.write(
        REPORT, agreement(records.where(~is_before_cutoff & is_coded), suggestions)
    )
    return suggestions
