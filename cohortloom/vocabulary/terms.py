"""Column mappings and normalisation for the free-text symptom and treatment fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.text import is_blank, slug
from cohortloom.operators.memo import with_memoised_column
from cohortloom.vocabulary.rules import Vocabulary


@dataclass(frozen=True)
class TermField:
    """A verbatim term column and its associated coded term and category columns.

    Attributes:
        vocabulary: The name that identifies this field's rules in a rule table.
        separators: Substrings replaced with ``_`` in the slug, applied in order.
        null_code_voids: If true, a null coded term gives a null start term. A blank coded term
            still falls back to the verbatim term.
    """

    vocabulary: str
    table: str
    typed: str
    coded: str
    category: str
    answer: str
    separators: tuple[str, ...]
    null_code_voids: bool

    def start_term(self) -> Column:
        """Return the term to recode: the coded term as is, or else the uppercased verbatim term."""
        coded = F.col(self.coded)
        is_uncoded = coded == "" if self.null_code_voids else is_blank(coded)
        return F.when(is_uncoded, F.upper(self.typed)).otherwise(coded)

    def slug(self, label: Column) -> Column:
        """Convert a label to the slug used in column names."""
        return slug(label, self.separators)

    def occurrences(self, df: DataFrame) -> DataFrame:
        """Project rows with a non-null start term onto the schema shared by both fields."""
        return df.select(
            F.lit(self.vocabulary).alias("vocabulary"),
            self.start_term().alias("start_term"),
            F.col(self.category).alias("category"),
            F.col(self.answer).alias("answer"),
            "usubjid",
            "studyid",
        ).where(F.col("start_term").isNotNull())

    def with_harmonised(
        self,
        df: DataFrame,
        output_col: str,
        vocabulary: Vocabulary,
        sample_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add the recoded, slugified term as ``output_col``, without shuffling the input rows.

        For streaming input, ``sample_df`` provides static rows used to identify frequent terms.
        """
        temp_cols = {"_start_term": self.start_term()}
        keys = (
            [*temp_cols, self.category] if vocabulary.tests_category else [*temp_cols]
        )
        term_slug = self.slug(
            vocabulary.recode(F.col("_start_term"), F.col(self.category))
        )
        sample_df = None if sample_df is None else sample_df.withColumns(temp_cols)
        return with_memoised_column(
            df.withColumns(temp_cols), output_col, term_slug, keys, sample_df
        ).drop(*temp_cols)


SYMPTOM_TERMS = TermField(
    vocabulary="SA",
    table="symptom_history",
    typed="saterm",
    coded="samodify",
    category="sacat",
    answer="saoccur",
    separators=(" - ", " / ", "/", " "),
    null_code_voids=True,
)

TREATMENT_TERMS = TermField(
    vocabulary="IN",
    table="interventions",
    typed="intrt",
    coded="inmodify",
    category="incat",
    answer="inoccur",
    separators=(" - ", "-", " / ", "/", " "),
    null_code_voids=False,
)

TERM_FIELDS = (SYMPTOM_TERMS, TREATMENT_TERMS)
