"""Filter, pivot, count and collapse a data-dependent set of boolean flags.

Flags start as *answers*, a long-format table with one row per subject and flag. Those that meet the
frequency threshold become ``Flags``, also in long format, so reports and models can handle any
number of them. Only stored tables hold flags as boolean columns, which are distinguished from other
columns by their family prefix.

Flag names come from free text and may contain dots, quotes and backticks, and a table has hundreds
of them. Expressions over all flags are therefore built in bulk, as SQL over numbered aliases.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.quoting import quoted
from cohortloom.operators.joins import Lookup, join_all, join_copartitioned, join_unique
from cohortloom.sources.literal import literal_array, literal_table
from cohortloom.sources.locations import materialise

COMORBIDITY_PREFIX = "comorbid_"
SYMPTOM_PREFIX = "symptoms_"
TREATMENT_PREFIX = "treat_"
ICU_TREATMENT_PREFIX = "icu_treat_"
FLAG_PREFIXES = (
    COMORBIDITY_PREFIX,
    SYMPTOM_PREFIX,
    TREATMENT_PREFIX,
    ICU_TREATMENT_PREFIX,
)

# Decodes sorted sparse codes into a dense array with each flag's value at its index. If a flag has
# two codes, only the first is used.
_DECODE_FLAGS_SQL = """
    flatten(transform(_codes, (code, no) -> IF(
        code DIV 2 = get(_codes, no - 1) DIV 2,
        array(),
        array_append(
            array_repeat(boolean(NULL), int(code DIV 2 - nvl(get(_codes, no - 1) DIV 2 + 1, 0))),
            code % 2 = 0))))
"""


def flag_answers(
    df: DataFrame,
    prefix: str,
    term: Column,
    value: Column,
    minimum: Column | int,
    n_rows: Column | int = 1,
) -> DataFrame:
    """Convert a table with one row per subject and term to the answers schema.

    Each answer contributes ``n_rows`` towards its flag's frequency threshold, ``minimum``. An
    answer with a null ``value`` only counts towards the threshold.
    """
    return df.where(term.isNotNull()).select(
        "usubjid",
        F.concat(F.lit(prefix), term).alias("flag"),
        value.alias("value"),
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.lit(minimum).cast("bigint").alias("minimum"),
    )


def _filter_frequent_flags(answers: DataFrame) -> DataFrame:
    """Return each ``flag`` that meets its frequency threshold and has a non-null value."""
    is_frequent = (F.sum("n_rows") >= F.min("minimum")) & (F.count("value") > 0)
    return (
        answers.groupBy("flag")
        .agg(is_frequent.alias("passes"))
        .where("passes")
        .select("flag")
    )


def get_common_flags(answers: DataFrame, standing: Collection[str] = ()) -> list[str]:
    """Return the flag columns for a wide table: the frequent flags plus all those in ``standing``."""
    return sorted(
        {row.flag for row in _filter_frequent_flags(answers).collect()}.union(standing)
    )


@dataclass(frozen=True)
class Flags:
    """Flags in long format.

    ``names`` lists every ``flag``, including those with no values. ``values`` has one row of
    ``usubjid``, ``flag`` and ``value`` for each non-null value.
    """

    names: DataFrame
    values: DataFrame

    @classmethod
    def of_common(cls, answers: DataFrame, standing: Collection[str] = ()) -> Flags:
        """Select the flags that meet the frequency threshold, plus all those in ``standing``."""
        required = literal_table(answers.sparkSession, zip(standing), "flag string")
        names = materialise(
            _filter_frequent_flags(answers)
            .where(~F.col("flag").isin(*standing))
            .union(required)
        )
        non_null = answers.where(F.col("value").isNotNull()).select(
            "usubjid", "flag", "value"
        )
        return cls(names, non_null).among(names)

    @classmethod
    def of_table(cls, subjects: DataFrame) -> Flags:
        """Unpivot the flag columns of a wide table, skipping nulls."""
        names = get_flag_names(subjects)
        aliased, aliases = _rename_to_sql_aliases(subjects, names)
        codes_sql = _concat_non_null_sql(
            f"IF({alias}, '{2 * i}', IF(NOT {alias}, '{2 * i + 1}', NULL))"
            for i, alias in enumerate(aliases)
        )
        code = F.col("code").try_cast("int")
        name = literal_array(names, "string")[F.shiftright(code, 1)]
        values = (
            aliased.selectExpr("usubjid", f"{codes_sql} AS codes")
            .select("usubjid", F.explode_outer(F.split("codes", ";")).alias("code"))
            .where(F.col("code") != "")
            .select("usubjid", name.alias("flag"), (code % 2 == 0).alias("value"))
        )
        return cls(
            literal_table(subjects.sparkSession, zip(names), "flag string"), values
        )

    def among(self, names: DataFrame) -> Flags:
        """Filter to the subset of flags in ``names``, which is read more than once."""
        filtered = Lookup(names, ["flag"]).join_to(
            self.values, "left_semi", spread_by="usubjid"
        )
        return Flags(names, filtered)

    def where(self, condition: Column) -> Flags:
        """Filter flags by a condition on the ``flag`` name column."""
        return Flags(self.names.where(condition), self.values.where(condition))

    def of_family(self, *prefixes: str) -> Flags:
        """Filter to the flags with any of the given family prefixes."""
        return self.where(F.col("flag").rlike(f"^({'|'.join(prefixes)})"))

    def counts(self, subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count ``n_answered`` and ``n_true`` per flag (``variable``) and group with any values."""
        return (
            self.values.join(subjects.select("usubjid", *by), "usubjid")
            .groupBy(F.col("flag").alias("variable"), *by)
            .agg(F.count("*").alias("n_answered"), F.count_if("value").alias("n_true"))
        )


@dataclass(frozen=True)
class FlagPivot:
    """A sparse encoding of the named flags: one ``_codes`` array per subject with any value.

    A code is twice the flag's index in ``names``, plus one if the value is false. Shuffles and joins
    therefore carry four bytes per value and nothing for nulls, and their query plans are the same
    for any number of flags. Codes are decoded into columns as the last step. ``GroupedData.pivot``
    would shuffle twice, the second time with eight bytes for every flag.
    """

    names: Sequence[str]
    packed: DataFrame

    @classmethod
    def of(cls, answers: DataFrame, names: Sequence[str]) -> FlagPivot:
        """Pivot the answers for the named flags. True takes precedence over false."""
        flag_indices = literal_table(
            answers.sparkSession, enumerate(names), "place int, flag string"
        )
        lookup = Lookup(
            flag_indices,
            ["flag"],
            n_bytes=sum(32 + len(name.encode()) for name in names),
        )
        # A subject has at most one answer per flag, so map-side aggregation gains nothing.
        per_subject = (
            lookup.join_to(
                answers.where(F.col("value").isNotNull()), "inner", spread_by="usubjid"
            )
            .selectExpr("usubjid", "2 * place + int(NOT value) AS code")
            .repartition("usubjid")
            .groupBy("usubjid")
            .agg(F.sort_array(F.collect_list("code")).alias("_codes"))
        )
        return cls(names, materialise(per_subject))

    @classmethod
    def of_common(cls, answers: DataFrame, standing: Collection[str] = ()) -> FlagPivot:
        """Pivot the frequent flags plus all those in ``standing``. The answers are read twice."""
        return cls.of(answers, get_common_flags(answers, standing))

    def table(self) -> DataFrame:
        """Return a wide table with ``usubjid`` and one boolean column per flag."""
        return self.unpacked(self.packed)

    def added_to(self, subjects: DataFrame, how: str = "left") -> DataFrame:
        """Append one boolean column per flag to a table with one row per subject."""
        return self.unpacked(self.joined_to(subjects, how))

    def joined_to(self, subjects: DataFrame, how: str = "left") -> DataFrame:
        """Join the packed flags to ``subjects``, keeping rows narrow for downstream steps."""
        return join_all(subjects, [self.packed], "usubjid", how)

    def value_of(self, name: str) -> Column:
        """Return one flag's value from the packed codes, or null if the flag does not exist."""
        if name not in self.names:
            return F.lit(None).cast("boolean")
        is_true, is_false = (
            F.array_contains("_codes", 2 * self.names.index(name) + bit)
            for bit in (0, 1)
        )
        return F.when(is_true, True).when(is_false, False)

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Replace ``_codes`` with one boolean column per flag, after all other columns."""
        other_cols = [column for column in df.columns if column != "_codes"]
        aliased, aliases = _rename_to_sql_aliases(df, other_cols)
        flag_exprs = (f"get(_values, {i}) AS _flag{i}" for i in range(len(self.names)))
        return (
            aliased.withColumn("_values", F.expr(_DECODE_FLAGS_SQL))
            .selectExpr(*aliases, *flag_exprs)
            .toDF(*other_cols, *self.names)
        )


def get_flag_names(subjects: DataFrame, *prefixes: str) -> list[str]:
    """Return the flag columns with the given prefixes (all by default), in code point order."""
    return sorted(
        name for name in subjects.columns if name.startswith(prefixes or FLAG_PREFIXES)
    )


def get_non_flag_columns(subjects: DataFrame) -> list[str]:
    """Return the names of all non-flag columns."""
    return [name for name in subjects.columns if not name.startswith(FLAG_PREFIXES)]


def select_flags(subjects: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the non-flag columns, followed by the named flags."""
    columns = [*get_non_flag_columns(subjects), *names]
    return (
        subjects
        if columns == subjects.columns
        else subjects.select(*map(quoted, columns))
    )


def move_flags_last(subjects: DataFrame) -> DataFrame:
    """Move the flag columns after all other columns, in sorted order."""
    return select_flags(subjects, get_flag_names(subjects))


def flag_value(subjects: DataFrame, name: str) -> Column:
    """Return the named flag column, or a null literal if the column is missing."""
    return (
        F.col(quoted(name)) if name in subjects.columns else F.lit(None).cast("boolean")
    )


def join_wide(tables: Mapping[str, DataFrame], bucketed: bool = False) -> DataFrame:
    """Validate and join subject tables, with all flags sorted after the other columns.

    Each table's flags are packed into one array for the join, using one byte each instead of eight.
    """
    packed, flag_exprs = dict(tables), {}
    for table_idx, (table_name, table) in enumerate(tables.items()):
        names = get_flag_names(table)
        flag_exprs |= {
            name: f"get(_flags{table_idx}, {i}) AS _flag"
            for i, name in enumerate(names)
        }
        if names:
            packed[table_name] = _pack_flags(
                table, get_non_flag_columns(table), names, f"_flags{table_idx}"
            )
    join = join_copartitioned if bucketed else join_unique
    joined, names = join(packed, "usubjid"), sorted(flag_exprs)
    other_cols = [
        column for column in joined.columns if not column.startswith("_flags")
    ]
    return joined.selectExpr(*other_cols, *map(flag_exprs.get, names)).toDF(
        *other_cols, *names
    )


def collapse_flags(subjects: DataFrame) -> DataFrame:
    """Collapse the flag columns so that the schema does not depend on the data.

    ``flags_true`` and ``flags_false`` replace the flags and list their names, separated by ``;``.
    """
    other_cols = get_non_flag_columns(subjects)
    names = get_flag_names(subjects)
    aliased, aliases = _rename_to_sql_aliases(subjects, names)

    def build_list_sql(negation: str) -> str:
        # Hex-encoded names need no escaping, and Spark decodes them once, during query planning.
        literals = (f"string(X'{name.encode().hex()}')" for name in names)
        return _concat_non_null_sql(
            f"IF({negation}{alias}, {lit}, NULL)"
            for alias, lit in zip(aliases, literals)
        )

    return aliased.selectExpr(
        *other_cols,
        f"{build_list_sql('')} AS flags_true",
        f"{build_list_sql('NOT ')} AS flags_false",
    )


def _concat_non_null_sql(exprs: Iterable[str]) -> str:
    """Build SQL that concatenates the non-null values of ``exprs``, separated by ``;``.

    Spark generates code for this, whereas a lambda would be interpreted for every subject and flag.
    """
    return f"concat_ws({', '.join([repr(';'), *exprs])})"


def _pack_flags(
    subjects: DataFrame,
    other_cols: Sequence[str],
    names: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Select ``other_cols`` and pack the named flags into the array column ``output_col``."""
    aliased, aliases = _rename_to_sql_aliases(subjects, names)
    array_sql = f"CAST(array({', '.join(aliases)}) AS array<boolean>)"
    # The no-op transform stops Spark's codegen from compiling all flags into one huge method.
    return aliased.selectExpr(
        *other_cols, f"transform({array_sql}, value -> value) AS {output_col}"
    )


def _rename_to_sql_aliases(
    df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Rename the given columns to SQL-safe aliases, and return the DataFrame and the aliases."""
    aliases = {name: f"_column{i}" for i, name in enumerate(names)}
    return df.toDF(*(aliases.get(name, name) for name in df.columns)), list(
        aliases.values()
    )
