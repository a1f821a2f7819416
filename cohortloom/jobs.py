"""Job registry. Each job takes a SparkSession and a delivery folder, and returns a DataFrame."""

from __future__ import annotations

from cohortloom.domains import (
    demographics,
    encounters,
    lab_results,
    microbiology,
    outcomes,
    pregnancy,
    symptoms,
    treatments,
    vital_signs,
)
from cohortloom.linkage import orphans, registrations
from cohortloom.models import (
    death_risk,
    hazards,
    imputation,
    symptom_clusters,
    term_coder,
    treatment_effects,
)
from cohortloom.plans import analysis_table, build, merge, subject_days
from cohortloom.quality import (
    coverage,
    durations,
    flag_losses,
    joint_outliers,
    measurements,
    mixed_units,
    profile,
    repeats,
    units,
    validation,
)
from cohortloom.reports import (
    admissions,
    distributions,
    findings,
    intensive_care,
    mortality,
    treatment_use,
)
from cohortloom.sharing import documents, release
from cohortloom.streaming.admissions import WeeklyAdmissions
from cohortloom.streaming.intake import RecordIntake
from cohortloom.streaming.sessions import EntrySessions
from cohortloom.streaming.treatments import IcuOxygen, TreatmentFlags
from cohortloom.streaming.vitals import AdmissionVitals
from cohortloom.vocabulary import (
    charts,
    dictionary,
    rule_audit,
    sketches,
    synonyms,
    unknown_terms,
)

JOBS_BY_TOPIC = {
    "Whole runs": (
        build.assemble_subjects,
        build.assemble_bucketed_subjects,
        build.build_cohort,
        analysis_table.preprocess_subjects,
        analysis_table.drop_sparse_columns,
        analysis_table.age_bands,
        analysis_table.admission_calendar,
        analysis_table.bmi_nutrition,
        subject_days.subject_day_table,
        merge.merge_new_pull,
        merge.update_subjects,
    ),
    "Single domains": (
        demographics.country_lookup,
        demographics.import_demographics,
        microbiology.import_microbiology,
        pregnancy.import_pregnancy,
        vital_signs.import_vital_signs,
        lab_results.import_lab_results,
        outcomes.import_outcomes,
        encounters.import_icu_stays,
        symptoms.harmonise_symptom_history,
        symptoms.flag_follow_up,
        symptoms.comorbidity_table,
        symptoms.symptom_table,
        treatments.harmonise_treatments,
        treatments.treatment_table,
        treatments.icu_treatment_table,
    ),
    "Data quality": (
        validation.validate_extracts,
        measurements.trim_limits,
        measurements.measurement_rejects,
        measurements.approx_trim_limits,
        units.site_unit_factors,
        mixed_units.site_unit_mixtures,
        joint_outliers.joint_vital_outliers,
        durations.recorded_durations,
        flag_losses.flag_missingness,
        flag_losses.frequency_gate_report,
        flag_losses.follow_up_counts,
        repeats.repeated_subjects,
        repeats.conflicting_answers,
        coverage.domain_coverage,
        coverage.study_completeness,
        coverage.cohort_attrition,
        profile.profile_extracts,
    ),
    "Record linkage": (
        orphans.relink_subject_ids,
        registrations.link_registrations,
    ),
    "Vocabulary curation": (
        dictionary.builtin_vocabulary_recode,
        charts.recode_chart_terms,
        dictionary.term_dictionary,
        dictionary.settle_terms,
        rule_audit.rule_hit_counts,
        rule_audit.rule_overwrites,
        rule_audit.vocabulary_correction_impact,
        unknown_terms.unmapped_terms,
        unknown_terms.term_spelling_suggestions,
        sketches.approx_subjects_per_term,
        sketches.approx_frequent_texts,
        synonyms.synonym_groups,
    ),
    "Reports": (
        treatment_use.early_oxygen_timing,
        treatment_use.treatment_use_by_month,
        treatment_use.ventilation_episodes,
        admissions.age_pyramid,
        admissions.weekly_admissions,
        admissions.dashboard_counts,
        findings.flag_prevalence_by_age,
        findings.symptom_combinations,
        findings.symptom_pairs,
        mortality.comorbidity_death_odds,
        mortality.case_fatality,
        mortality.outcome_incidence_curves,
        distributions.measurement_summary,
        distributions.stay_durations,
        intensive_care.icu_daily_census,
        intensive_care.treatments_within_icu_stay,
        intensive_care.vitals_before_icu,
    ),
    "Models": (
        death_risk.death_risk_model,
        hazards.death_hazard_ratios,
        treatment_effects.treatment_weighted_risks,
        symptom_clusters.symptom_clusters,
        term_coder.term_coder,
        imputation.impute_measurements,
    ),
    "Sharing": (
        release.release_cohort,
        documents.subject_documents,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

STREAMS = {
    "admission_vitals": AdmissionVitals,
    "treatment_flags": TreatmentFlags,
    "weekly_admissions": WeeklyAdmissions,
    "icu_oxygen": IcuOxygen,
    "record_intake": RecordIntake,
    "entry_sessions": EntrySessions,
}
