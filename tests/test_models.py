"""Tests for the models against reference implementations and held-out data."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.models import death_risk, imputation, term_coder
from cohortloom.models.imputation import (
    IMPUTED_COLUMNS,
    N_IMPUTATIONS,
    impute,
    impute_measurements,
)
from cohortloom.models.symptom_clusters import fit_kmeans, symptom_clusters
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from tests.made_up import write_delivery


def fit_reference_ridge_logistic(features, labels):
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        risk = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (risk * (1 - risk)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (risk - labels) + penalty @ weights
        )
    return weights


class TestDeathRisk:
    @pytest.mark.parametrize("cohort", ["sample", "awkward"])
    def test_risks_match_reference_fit(self, spark, request, cohort, tmp_path):
        data_dir, oracle = (
            request.getfixturevalue(f"{cohort}_{x}") for x in ("dir", "expected")
        )
        subjects = oracle.query(
            """
            SELECT usubjid,
                   coalesce(outcome IN ('death', 'discharge') AND date_admit < '2022-01-01', false),
                   coalesce(outcome = 'death', false), 1, (age - 60) / 20, slider_sex = 'Male',
                   len([f FOR f IN split(flags_true, ';') IF starts_with(f, 'comorbid_')]),
                   (vs_oxysat - 94) / 4, (vs_resp - 22) / 6, (lab_crp - 80) / 80
            FROM preprocess_subjects ORDER BY usubjid
            """,
            "preprocess_subjects",
        ).fetchall()
        train_mask, died = (
            np.array([row[column] for row in subjects]) for column in (1, 2)
        )
        features = np.nan_to_num(np.array([row[3:] for row in subjects], float))
        weights = fit_reference_ridge_logistic(features[train_mask], died[train_mask])

        scored = sorted(
            death_risk.death_risk_model(spark, data_dir, tmp_path).collect()
        )

        assert [row[:2] for row in scored] == [row[:2] for row in subjects]
        expected_risks = 1 / (1 + np.exp(-features @ weights))
        assert [row.risk for row in scored] == pytest.approx(expected_risks, rel=1e-7)
        report = dict(
            TableStore.open(spark, data_dir, tmp_path).read(death_risk.REPORT).collect()
        )
        assert report["weight_age"] == pytest.approx(weights[1], abs=1e-7)
        assert report["later_auc"] > (0.7 if cohort == "sample" else 0)

    def test_auc_is_exact_for_large_cohort(self, spark):
        rng = np.random.default_rng(0)
        risks = rng.random(20_000).round(4)
        died = rng.random(20_000) < risks
        scored_df = literal_table(
            spark, zip(risks, died * 1.0), "risk double, died double"
        )
        report_df = death_risk.build_model_report(
            scored_df.withColumn("in_test", F.lit(True)), {"age": 1.0}
        )
        survivor_risks = np.sort(risks[~died])
        ranks = [
            survivor_risks.searchsorted(risks[died], side) for side in ("left", "right")
        ]
        expected_auc = np.mean(ranks) / len(survivor_risks)
        assert dict(report_df.collect())["later_auc"] == pytest.approx(
            expected_auc, abs=1e-12
        )

    def test_risk_is_null_when_training_set_has_one_class(self, spark, tmp_path):
        stays = {
            "early": (date(2021, 12, 31), "Died"),
            "late": (date(2022, 1, 1), "Alive"),
        }
        data_dir = write_delivery(
            tmp_path,
            demographics=[
                {"usubjid": s, "rfstdtc": day} for s, (day, _) in stays.items()
            ],
            dispositions=[
                {"usubjid": s, "dsterm": outcome} for s, (_, outcome) in stays.items()
            ],
        )
        scored_df = death_risk.death_risk_model(spark, data_dir, tmp_path / "store")
        assert sorted(scored_df.collect()) == [
            ("early", True, None),
            ("late", False, None),
        ]


def compute_centroid_distances(vectors, labels):
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    return (
        distances[np.arange(len(labels)), np.unique(labels, return_inverse=True)[1]],
        distances,
    )


def assert_good_clusters(vectors, assignments):
    labels = np.array([row.cluster_no for row in assignments])
    costs, distances = compute_centroid_distances(vectors, labels)
    assert [row.squared_distance for row in assignments] == pytest.approx(
        costs, abs=1e-9
    )
    assert len(set(labels)) == min(4, len(np.unique(vectors, axis=0)))
    assert np.mean(costs <= distances.min(axis=1) + 1e-9) >= 0.98
    most_common = np.argsort(-vectors.sum(axis=0), kind="stable")[:2]
    assert (
        costs.sum()
        <= compute_centroid_distances(vectors, vectors[:, most_common] @ [1, 2])[
            0
        ].sum()
        + 1e-9
    )


class TestSymptomClusters:
    def test_clusters_sample_cohort(self, spark, sample_dir, sample_expected, tmp_path):
        sql = "SELECT usubjid, split(flags_true, ';') FROM symptom_table WHERE flags_true > ''"
        symptoms = dict(sample_expected.query(sql, "symptom_table").fetchall())
        names = sorted(set().union(*symptoms.values()))
        assignments = symptom_clusters(spark, sample_dir, tmp_path).collect()
        assert sorted(row.usubjid for row in assignments) == sorted(symptoms)
        vectors = np.array(
            [np.isin(names, symptoms[row.usubjid]) for row in assignments], int
        )
        assert_good_clusters(vectors, assignments)
        profiles_df = TableStore.open(spark, sample_dir, tmp_path).read(
            "symptom_cluster_profiles"
        )
        sizes = dict(profiles_df.select("cluster_no", "n_subjects").collect())
        assert sizes == Counter(row.cluster_no for row in assignments)

    @pytest.mark.parametrize("further", [[[]], [[], [2]], [[], [2], [3], [2, 3], [4]]])
    def test_clusters_when_all_subjects_share_top_two_symptoms(self, spark, further):
        rows = [([0, 1, *extra_symptoms],) for extra_symptoms in further * 3]
        symptoms_df = literal_table(spark, rows, "symptoms array<int>")
        assignments = fit_kmeans(symptoms_df, n_symptoms=5).place(symptoms_df).collect()
        vectors = np.array(
            [[i in row.symptoms for i in range(5)] for row in assignments], int
        )
        assert_good_clusters(vectors, assignments)


class TestTermCoder:
    @staticmethod
    def suggestions(spark, folder, train, test):
        rows = [
            {
                "usubjid": "S1",
                "saterm": text,
                "samodify": code,
                "entered_at": entered_at,
            }
            for entered_at, pairs in (
                (datetime(2021, 12, 31), train),
                (datetime(2022, 1, 1), test),
            )
            for text, code in pairs
        ]
        data_dir = write_delivery(folder, symptom_history=rows)
        suggestions_df = term_coder.term_coder(spark, data_dir, folder / "store")
        return {row.raw_text: row[1:] for row in suggestions_df.collect()}

    def test_agreement_on_held_out_records(
        self, spark, sample_dir, sample_expected, tmp_path
    ):
        test = sample_expected.query(
            """SELECT upper(saterm), upper(samodify) FROM symptom_history
               WHERE saterm <> '' AND entered_at >= '2022-01-01'"""
        ).fetchall()
        actual = term_coder.term_coder(spark, sample_dir, tmp_path).collect()
        assert sorted(row.raw_text for row in actual) == sorted(
            {text for text, _ in test}
        )
        by_text = {row.raw_text: row for row in actual}
        coded = [(by_text[text], code) for text, code in test if code]
        agreement = {
            seen: np.mean(
                [row.suggestion == code for row, code in coded if row.seen == seen]
            )
            for seen in (True, False)
        }
        assert agreement[True] > 0.9 and agreement[False] > 0.8
        report_df = TableStore.open(spark, sample_dir, tmp_path).read(term_coder.REPORT)
        assert {
            row.seen: row.agreement for row in report_df.collect()
        } == pytest.approx(agreement)

    def test_codes_seen_misspelled_and_out_of_vocabulary_text(self, spark, tmp_path):
        train = [
            ("cough", "Cough"),
            ("Cough", "COUGH"),
            ("COUGH", "FEVER"),
            ("fever", "FEVER"),
        ]
        train += [("tie", "B"), ("tie", "A"), ("uncoded", ""), ("", "X"), (None, "X")]
        long_note = "lorem " * 2000 + "fever"
        test = [
            (text, "LEAKED")
            for text in ("cOUGH", "tie", "coughh!", long_note, "山", "", None)
        ]
        actual = self.suggestions(spark, tmp_path, train, test)
        assert actual == {
            "COUGH": (True, "COUGH", pytest.approx(2 / 3)),
            "TIE": (True, "A", 0.5),
            "COUGHH!": (False, "COUGH", 1.0),
            long_note.upper(): (False, "FEVER", 1.0),
            "山": (False, "COUGH", 0.0),
        }

    def test_suggestion_is_null_without_training_rows(self, spark, tmp_path):
        actual = self.suggestions(
            spark, tmp_path, [("cough", None)], [("cough", "COUGH")]
        )
        assert actual == {"COUGH": (False, None, None)}


class TestImputation:
    def test_recovers_masked_values_without_bias(self, spark):
        rng = np.random.default_rng(0)
        age = rng.normal(60, 15, 3000)
        heart_rate = 40 + 0.8 * age + rng.normal(0, 8, 3000)
        pulse = heart_rate + rng.normal(0, 3, 3000)
        # Pulse is missing more often for older subjects, so the observed mean is biased low.
        missing = rng.random(3000) < np.where(age > 60, 0.6, 0.1)
        observed_pulse = [
            None if is_missing else value for value, is_missing in zip(pulse, missing)
        ]
        subjects_df = literal_table(
            spark,
            zip(
                map("{:04d}".format, range(3000)),
                age,
                heart_rate,
                observed_pulse,
                [None] * 3000,
            ),
            "usubjid string, age double, vs_hr double, vs_pulse double, vs_map double",
        )

        def impute_pulse(df):
            rows = impute(df, ["vs_hr", "vs_pulse", "vs_map"], [F.col("age")]).collect()
            assert {row.vs_map for row in rows} == {None}
            return np.array([row.vs_pulse for row in sorted(rows)]).reshape(
                3000, N_IMPUTATIONS
            )

        imputed = impute_pulse(subjects_df)
        assert (imputed[~missing] == pulse[~missing, None]).all()
        errors = imputed[missing].mean(axis=1) - pulse[missing]
        assert abs(errors.mean()) < 0.5 and errors.std() < 4
        assert imputed[missing].var(axis=1, ddof=1).mean() == pytest.approx(
            3**2, rel=0.3
        )
        assert impute_pulse(subjects_df.repartition(3)) == pytest.approx(
            imputed, rel=1e-9
        )

    def test_pooled_standard_error_matches_complete_case_estimate(self, spark):
        rng = np.random.default_rng(0)
        circumferences = [*rng.normal(30, 10, 400), *[None] * 3_600]
        rows = zip(map(str, range(4_000)), rng.normal(60, 15, 4_000), circumferences)
        subjects_df = literal_table(
            spark, rows, "usubjid string, age double, vs_muarmcir double"
        )
        imputed_df = impute(
            subjects_df, ["vs_muarmcir"], [F.col("age")], n_imputations=200
        )
        estimates_df = imputed_df.groupBy("imputation_no").agg(
            F.avg("vs_muarmcir"), F.variance("vs_muarmcir") / 4_000
        )
        _, means, variances = np.array(estimates_df.collect()).T
        pooled_se = np.sqrt(variances.mean() + (1 + 1 / 200) * means.var(ddof=1))
        assert pooled_se == pytest.approx(
            np.std(circumferences[:400], ddof=1) / 20, rel=0.15
        )

    def test_fit_iterates_until_convergence(self, spark, monkeypatch, caplog):
        monkeypatch.setattr(imputation, "TOLERANCE", 0.002)
        rng = np.random.default_rng(0)
        ages = np.sort(rng.normal(60, 15, 2_000))
        pulses = [*(ages[:400] + rng.normal(0, 2, 400)), *[None] * 1_600]
        rows = zip(map(str, range(2_000)), ages, pulses)
        subjects_df = literal_table(
            spark, rows, "usubjid string, age double, vs_pulse double"
        )
        with caplog.at_level("INFO", imputation.__name__):
            impute(subjects_df, ["vs_pulse"], [F.col("age")], n_imputations=1)
        ((n_iterations, final_delta),) = (record.args for record in caplog.records)
        assert n_iterations > 12 and final_delta < 0.002

    def test_imputes_all_missing_values_for_every_subject(
        self, spark, awkward_dir, awkward_expected
    ):
        sql = f"SELECT usubjid, {', '.join(IMPUTED_COLUMNS)} FROM preprocess_subjects"
        subjects = sorted(awkward_expected.query(sql, "preprocess_subjects").fetchall())
        observed = np.array([row[1:] for row in subjects], float).repeat(
            N_IMPUTATIONS, axis=0
        )
        rows = sorted(impute_measurements(spark, awkward_dir).collect())
        imputation_ids = range(1, N_IMPUTATIONS + 1)
        assert [row[:2] for row in rows] == [
            (row[0], i) for row in subjects for i in imputation_ids
        ]
        imputed = np.array([row[2:-1] for row in rows], float)
        missing = np.isnan(observed)
        assert (imputed[~missing] == observed[~missing]).all()
        assert (
            (np.nanmin(observed, axis=0) <= imputed)
            & (imputed <= np.nanmax(observed, axis=0))
        ).all()
        assert [row.n_imputed for row in rows] == missing.sum(axis=1).tolist()
