"""K-means clustering of subjects into four clinical phenotypes based on admission symptoms.

Clusters are initialised from a natural clinical baseline: grouping by the two most common symptoms.
Each iteration can only improve on that baseline, and the result is deterministic. Spark ML's
k-means does not accept initial centroids, so the algorithm is implemented here. Each iteration is
an aggregation over the distinct symptom sets, weighted by subject count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.flags import SYMPTOM_PREFIX, Flags
from cohortloom.operators.joins import Lookup
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.literal import literal_array, literal_table
from cohortloom.sources.locations import materialise
from cohortloom.sources.store import TableStore

N_CLUSTERS = 4
# K-means has converged when at most this fraction of subjects is closer to another centroid.
REASSIGNMENT_TOLERANCE = 0.005

_EPSILON = 1e-9
_ALL_SUBJECTS = -1


@dataclass(frozen=True)
class Clustering:
    """A cluster assignment expression over ``symptoms``, with the resulting sizes and centroids."""

    cluster_no: Column
    sizes: np.ndarray
    means: np.ndarray

    def distances(self) -> Column:
        """Return the squared distance to each centroid, or infinity for an empty cluster."""
        return F.array(
            *(
                _squared_distance(centroid) if size else F.lit(float("inf"))
                for size, centroid in zip(self.sizes, self.means)
            )
        )

    def nearest(self) -> Column:
        """Return the index of the nearest centroid, breaking ties by lowest index."""
        indexed = F.transform(
            self.distances(), lambda distance, i: F.struct(distance, i.alias("no"))
        )
        return F.array_min(indexed)["no"]

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, ``distances`` and the ``squared_distance`` to the assigned centroid."""
        assigned_distance = F.greatest(F.get("distances", "cluster_no"), F.lit(0.0))
        assigned = df.withColumns(
            {"cluster_no": self.cluster_no, "distances": self.distances()}
        )
        return assigned.withColumn("squared_distance", assigned_distance)


def _squared_distance(centroid: np.ndarray) -> Column:
    """Compute the squared distance sparsely: start at the zero vector and adjust per symptom."""
    deltas = literal_array(1 - 2 * centroid, "double")
    return F.aggregate(
        "symptoms", F.lit(float(centroid @ centroid)), lambda acc, i: acc + deltas[i]
    )


def build_symptom_sets(flags: Flags, names: list[str]) -> DataFrame:
    """Return subjects with any named flag set, with the indices of those flags as ``symptoms``."""
    flag_indices = literal_table(
        flags.values.sparkSession, enumerate(names), "place int, flag string"
    )
    return (
        Lookup(flag_indices, ["flag"])
        .join_to(flags.values.where("value"), "inner", spread_by="usubjid")
        .groupBy("usubjid")
        .agg(F.sort_array(F.collect_list("place")).alias("symptoms"))
    )


def fit_kmeans(symptom_sets: DataFrame, n_symptoms: int) -> Clustering:
    """Run Lloyd's algorithm, reseeding an empty cluster with the set farthest from its centroid."""
    set_counts = materialise(symptom_sets.groupBy("symptoms").count())
    prevalence = _summarise_clusters(set_counts, F.lit(0), n_symptoms).means[0]
    top_symptoms = np.argsort(-prevalence, kind="stable")[:2].tolist()
    indicators = (F.array_contains("symptoms", i).cast("int") for i in top_symptoms)
    cluster_no = sum(
        (present * (1 << bit) for bit, present in enumerate(indicators)), F.lit(0)
    )

    while True:
        clustering = _summarise_clusters(set_counts, cluster_no, n_symptoms)
        assigned = clustering.place(set_counts)
        if not clustering.sizes.all():
            candidates = assigned.where(F.col("squared_distance") > _EPSILON)
            if farthest := candidates.orderBy(
                F.desc("squared_distance"), "symptoms"
            ).first():
                empty_cluster = int(clustering.sizes.argmin())
                is_farthest = F.col("symptoms") == literal_array(
                    farthest.symptoms, "int"
                )
                cluster_no = F.when(is_farthest, empty_cluster).otherwise(cluster_no)
                continue
        gain = F.col("squared_distance") - F.array_min("distances")
        n_to_reassign = (
            assigned.where(gain > _EPSILON).agg(F.sum("count")).first()[0] or 0
        )
        if n_to_reassign <= REASSIGNMENT_TOLERANCE * clustering.sizes.sum():
            return clustering
        cluster_no = clustering.nearest()


def _summarise_clusters(
    set_counts: DataFrame, cluster_no: Column, n_symptoms: int
) -> Clustering:
    """Compute cluster sizes and centroids, collecting one count per cluster and flag."""
    totals = (
        set_counts.withColumn("cluster_no", cluster_no)
        .withColumn("symptom_no", F.explode(F.array_append("symptoms", _ALL_SUBJECTS)))
        .groupBy("cluster_no", "symptom_no")
        .sum("count")
    )
    counts = np.zeros((N_CLUSTERS, n_symptoms + 1), np.int64)
    for cluster, symptom, count in totals.collect():
        counts[cluster, symptom] = count
    sizes = counts[:, _ALL_SUBJECTS]
    return Clustering(
        cluster_no, sizes, counts[:, :_ALL_SUBJECTS] / np.maximum(sizes, 1)[:, None]
    )


def build_cluster_profiles(
    spark: SparkSession, clustering: Clustering, names: list[str]
) -> DataFrame:
    """Return each cluster's size and the prevalence of each symptom within it."""
    rows = (
        (cluster_no, int(size), name, float(share))
        for cluster_no, (size, centroid) in enumerate(
            zip(clustering.sizes, clustering.means)
        )
        if size
        for name, share in zip(names, centroid)
    )
    schema = "cluster_no int, n_subjects bigint, flag string, share double"
    return literal_table(spark, rows, schema)


def symptom_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign subjects to four symptom clusters and store the cluster profiles."""
    flags = Cohort.open(spark, data_dir, settings).flags([SYMPTOM_PREFIX])
    names = sorted(row.flag for row in flags.names.collect())
    symptom_sets = materialise(build_symptom_sets(flags, names))
    clustering = fit_kmeans(symptom_sets, len(names))
    store = TableStore.open(spark, data_dir, store_dir)
    store.write(
        "symptom_cluster_profiles", build_cluster_profiles(spark, clustering, names)
    )
    return clustering.place(symptom_sets).select(
        "usubjid", "cluster_no", "squared_distance"
    )
