"""Tests for extract I/O, deliveries, the table store and the shared folder."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from cohortloom.domains.symptoms import harmonise_symptom_history
from cohortloom.domains.vital_signs import import_vital_signs
from cohortloom.quality.validation import validate_extracts
from cohortloom.sources import csv_records
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.extracts import ingest_extract, read_extract, write_extract
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import (
    Location,
    materialise,
    materialise_with_cleanup,
    get_shared_folder,
)
from cohortloom.sources.schemas import SchemaError, ddl
from cohortloom.sources.store import TableStore
from cohortloom.streaming.vitals import AdmissionVitals
from tests.expected import assert_same_rows
from tests.made_up import write_table

HEADER = "REC_ID,USUBJID,RPTESTCD,RPSTRESC,ENTERED_AT\n"

# Synthetic edge-case strings that a CSV writer or reader might corrupt.
ADVERSARIAL_TEXTS = [
    *[
        "",
        " ",
        " padded ",
        "\t",
        " NA",
        "na",
        "null",
        "#comment",
        "\ufeffmark",
        "é山😷",
        "\u2028",
    ],
    *[
        ",",
        '"',
        '""',
        '"quoted"',
        'in "the" middle',
        ' "a",b" ',
        "'",
        "\\",
        '\\"',
        "\\n",
        '",\\',
    ],
    *[
        "\n",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n\n",
        "end\r",
        '"\n"',
        "nul\0",
        "long, " * 3000,
    ],
]


class TestExtracts:
    def test_round_trip_preserves_all_values_except_literal_na(self, spark, tmp_path):
        ages = [None, float("nan"), float("inf"), 0.1 + 0.2, -1e-300]
        entered_at = datetime(2021, 3, 28, 2, 30, 0, 123456)
        rows = [
            (
                i,
                text,
                "NA",
                date(2020, 2, 29),
                ages[i % 5],
                None,
                text,
                "",
                text,
                entered_at,
            )
            for i, text in enumerate(ADVERSARIAL_TEXTS)
        ] * 2
        write_extract(
            literal_table(spark, rows, ddl("demographics")), str(tmp_path / "out")
        )
        df = read_extract(spark, "demographics", str(tmp_path / "out"))
        assert_same_rows(df.collect(), [(*row[:2], None, *row[3:]) for row in rows])

    def test_single_file_is_split_across_tasks(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(csv_records, "RANGE_BYTES", 1_000)
        texts = [
            *ADVERSARIAL_TEXTS,
            '9,"looks,like","a",record,\n' * 150,
            *ADVERSARIAL_TEXTS[:-1] * 5,
        ]
        rows = [(i, text, "", text[:9], None) for i, text in enumerate(texts)]
        with (tmp_path / "one.csv").open("w", encoding="utf-8", newline="") as file:
            file.write(HEADER)
            csv.writer(file).writerows(rows)
        df = read_extract(spark, "reproductive", str(tmp_path / "one.csv"))
        actual = df.withColumn("task", F.spark_partition_id()).collect()
        assert [row[:-1] for row in actual] == rows and len(
            {row.task for row in actual}
        ) > 4

    def test_split_at_any_offset_neither_drops_nor_duplicates_records(self):
        rng = random.Random(0)
        fields = [
            "",
            "a",
            '5" tall',
            '""',
            '"a\nb"',
            '"\n""\n,"',
            '""""',
            '",\r\n"',
            'x""',
        ]
        for _ in range(30):
            lines = [",".join(rng.choices(fields, k=3)) + "\n" for _ in range(5)]
            content = "".join(lines).encode()
            record_starts = [len("".join(lines[:i])) for i in range(6)]
            for offset in range(1, len(content)):
                in_quotes = content.index(b"\n", offset - 1) + 1 not in record_starts
                end = min(start for start in record_starts if start >= offset)
                assert (
                    csv_records.read_records_in_range(
                        io.BytesIO(content), 0, offset, False
                    )
                    == content[:end]
                )
                rest = csv_records.read_records_in_range(
                    io.BytesIO(content), offset, len(content), in_quotes
                )
                assert rest == content[end:]

    def test_files_may_differ_in_column_order_and_compression(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(csv_records, "RANGE_BYTES", 30)
        (tmp_path / "a.csv").write_text(HEADER + '1,5" tall,x,y,\n2,"b\nb",x,y,')
        (tmp_path / "b.csv").write_text(HEADER)
        reordered = "entered_at,rpstresc,rptestcd,usubjid,rec_id\n,y,x,c,3\n"
        (tmp_path / "c.csv.gz").write_bytes(gzip.compress(reordered.encode()))
        actual = read_extract(spark, "reproductive", str(tmp_path)).collect()
        subjects = enumerate(['5" tall', "b\nb", "c"], 1)
        assert actual == [
            (rec_id, subject, "x", "y", None) for rec_id, subject in subjects
        ]

    @pytest.mark.parametrize("range_bytes", [30, 1 << 20])
    @pytest.mark.parametrize("record", ["1,S1", "1,S1,a,b,,c"])
    def test_rejects_wrong_field_count(
        self, spark, tmp_path, monkeypatch, record, range_bytes
    ):
        monkeypatch.setattr(csv_records, "RANGE_BYTES", range_bytes)
        (tmp_path / "short.csv").write_text(f"{HEADER}{record}\n")
        with pytest.raises(PySparkException, match="short.csv is not sound CSV"):
            read_extract(spark, "reproductive", str(tmp_path)).collect()

    def test_regular_files_use_one_native_csv_scan_per_layout(
        self, spark, tmp_path, capsys
    ):
        rows = [
            (i, text, "", text[:9], None) for i, text in enumerate(ADVERSARIAL_TEXTS)
        ]
        for name, line_ending in (("a", "\n"), ("b 100%", "\r\n"), ("c [1]", "\n")):
            with (tmp_path / f"{name}.csv").open(
                "w", encoding="utf-8", newline=""
            ) as file:
                writer = csv.writer(
                    file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
                )
                writer.writerows([HEADER.strip().split(","), *rows])
        df = read_extract(spark, "reproductive", str(tmp_path))
        df.explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan csv") == 2 and "Arrow" not in plan
        assert_same_rows(df.collect(), rows * 3)

    def test_reads_large_file_with_cr_line_endings(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(csv_records, "RANGE_BYTES", 30)
        (tmp_path / "old.csv").write_text(
            f'{HEADER.strip()}\r1,"a\nb",x,y,\r2,"c\rd",x,y,\r'
        )
        df = read_extract(spark, "reproductive", str(tmp_path))
        assert [row.usubjid for row in df.collect()] == ["a\nb", "c\rd"]

    def test_parses_mixed_line_endings(self, spark, tmp_path):
        header = "REC_ID,USUBJID,RPTESTCD,ENTERED_AT,RPSTRESC"
        content = f'{header}\n1,S,,,Y\r\n\r\n2,S,,,"N\r"\n3,S,,,"\r\n"\r\n'
        (tmp_path / "mixed.csv").write_text(content)
        df = read_extract(spark, "reproductive", str(tmp_path))
        assert [row.rpstresc for row in df.collect()] == ["Y", "N\r", "\r\n"]

    def test_line_ending_change_late_in_file_is_parsed_or_rejected(
        self, spark, tmp_path
    ):
        lines = ["REC_ID,USUBJID,RPTESTCD,ENTERED_AT,RPSTRESC", *["1,S,,,Y"] * 10_000]
        (tmp_path / "late.csv").write_text("\r\n".join(lines) + "\n")
        df = read_extract(spark, "reproductive", str(tmp_path))
        assert df.groupBy("rpstresc").count().collect() == [("Y", 10_000)]
        for eol, other_eol in (("\n", "\r\n"), ("\r\n", "\n")):
            (tmp_path / "late.csv").write_text(
                eol.join(lines) + f"{other_eol}2,S,,,Y{eol}"
            )
            with pytest.raises(PySparkException, match="late.csv is not sound CSV"):
                read_extract(spark, "reproductive", str(tmp_path)).collect()

    def test_csv_output_format(self, spark, tmp_path):
        row = (1, 'a,"b"', None, "", datetime(2021, 1, 1))
        write_extract(
            literal_table(spark, [row], ddl("reproductive")), str(tmp_path / "out")
        )
        (file,) = (tmp_path / "out").glob("*.csv")
        assert (
            file.read_text() == HEADER + '1,"a,""b""",NA,,2021-01-01 00:00:00.000000\n'
        )

    def test_reads_spreadsheet_export_with_any_header_case_and_order(
        self, spark, tmp_path
    ):
        content = (
            'rpStresc,Extra,usubjid,REC_ID,Entered_At,RPTESTCD\r\n,x,"S1",7,,NA\r\n'
        )
        (tmp_path / "extract.csv").write_text(content, encoding="utf-8-sig")
        df = read_extract(spark, "reproductive", str(tmp_path / "extract.csv"))
        assert df.collect() == [(7, "S1", None, "", None)]

    def test_schema_error_names_missing_column(self, spark, tmp_path):
        (tmp_path / "extract.csv").write_text(HEADER.replace("RPSTRESC,", ""))
        with pytest.raises(
            SchemaError, match="reproductive extract .* lacks column rpstresc"
        ):
            read_extract(spark, "reproductive", str(tmp_path / "extract.csv"))

    def test_rejects_value_of_wrong_type(self, spark, tmp_path):
        (tmp_path / "extract.csv").write_text(
            HEADER + "seven,S1,PREGIND,Y,2021-01-01\n"
        )
        with pytest.raises(PySparkException, match="rec_id is not a bigint: seven"):
            read_extract(spark, "reproductive", str(tmp_path / "extract.csv")).collect()

    @pytest.mark.parametrize("range_bytes", [9, 1 << 20])
    def test_ingest_assigns_rec_ids_in_file_order(
        self, spark, tmp_path, monkeypatch, range_bytes
    ):
        monkeypatch.setattr(csv_records, "RANGE_BYTES", range_bytes)
        export_dir = tmp_path / "RP"
        export_dir.mkdir()
        (export_dir / "1.csv").write_text("USUBJID,RPTESTCD,RPSTRESC\nZ,PREGIND,Y\n")
        (export_dir / "2.csv").write_text(
            "USUBJID,RPTESTCD,RPSTRESC\nA,PREGIND,\nM,NA,N\n"
        )
        extract_date = date(2023, 1, 10)
        ingest_extract(spark, str(export_dir), "reproductive", tmp_path, extract_date)
        ingested = Delivery(spark, tmp_path)["reproductive"].orderBy("rec_id").collect()
        assert [row.usubjid + row.rpstresc for row in ingested] == ["ZY", "A", "MN"]
        assert {row.entered_at for row in ingested} == {datetime(2023, 1, 10)}


class TestDelivery:
    def test_csv_and_parquet_results_match(
        self, spark, awkward_dir, awkward_expected, tmp_path
    ):
        for table in ("symptom_history", "term_rules"):
            write_extract(
                Delivery(spark, awkward_dir)[table], str(tmp_path / f"{table}.csv")
            )
        answers_df = harmonise_symptom_history(spark, tmp_path, tmp_path / "store")
        awkward_expected.check("harmonise_symptom_history", answers_df)

    def test_validates_parquet_column_types(self, spark, awkward_dir, tmp_path):
        df = Delivery(spark, awkward_dir)["vital_signs"].withColumn("vsdy", F.lit("1"))
        df.write.parquet(str(tmp_path / "vital_signs.parquet"))
        with pytest.raises(SchemaError, match="vsdy is string instead of double"):
            Delivery(spark, tmp_path)["vital_signs"]

    @pytest.mark.parametrize("faulty", range(3))
    def test_validates_schema_of_every_file(self, spark, awkward_dir, tmp_path, faulty):
        inbox = tmp_path / "inbox"
        files = [inbox / "vital_signs.parquet" / f"{i}.parquet" for i in range(3)]
        for file in files:
            write_table(file, "vital_signs", [{"usubjid": "S1"}])
        pq.write_table(
            pq.read_table(files[faulty]).drop_columns("vsstresn"), files[faulty]
        )
        for table in Path(awkward_dir).iterdir():
            if table.stem != "vital_signs":
                (inbox / table.name).symlink_to(table)

        error_pattern = (
            f"vital_signs extract at .*/{faulty}.parquet lacks column vsstresn"
        )
        for job in (import_vital_signs, validate_extracts):
            with pytest.raises(SchemaError, match=error_pattern):
                job(spark, inbox, tmp_path / "store")
        stream = AdmissionVitals(Delivery(spark, inbox), tmp_path / "job")
        with pytest.raises(StreamingQueryException, match=error_pattern):
            stream.catch_up()

    def test_partition_column_passes_schema_validation(
        self, spark, awkward_dir, tmp_path
    ):
        df = Delivery(spark, awkward_dir)["reproductive"]
        df.write.parquet(str(tmp_path / "reproductive.parquet"), partitionBy="rptestcd")
        assert_same_rows(
            Delivery(spark, tmp_path)["reproductive"].collect(), df.collect()
        )

    def test_csv_is_parsed_only_once(self, spark, tmp_path):
        (tmp_path / "reproductive.csv").write_text(HEADER + "1,S1,PREGIND,Y,\n")
        delivery = Delivery(spark, tmp_path)
        assert delivery["reproductive"].count() == 1
        (tmp_path / "reproductive.csv").write_text("unreadable now")
        assert delivery["reproductive"].collect() == [(1, "S1", "PREGIND", "Y", None)]

    def test_error_names_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="encounters"):
            Delivery(spark, tmp_path)["encounters"]


class TestStore:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return TableStore(Location(spark, str(tmp_path)))

    def test_table_can_be_overwritten_from_its_previous_version(self, spark, store):
        first_version = store.write("numbers", spark.range(3))
        store.write("numbers", first_version.where("id > 0"), reason="second")
        assert sorted(store.read("numbers").collect()) == [(1,), (2,)]
        assert store.current("numbers").notes["reason"] == "second"
        assert first_version.count() == 3

    def test_interrupted_write_preserves_previous_version(self, spark, store):
        def write_then_fail(path):
            spark.range(99).write.parquet(path)
            raise InterruptedError

        store.write("numbers", spark.range(3))
        with pytest.raises(InterruptedError):
            store.publish("numbers", write_then_fail)
        assert store.read("numbers").count() == 3
        store.write("numbers", spark.range(5))
        assert store.read("numbers").count() == 5

    def test_reading_unknown_table_raises(self, store):
        assert store.latest("nothing") is None
        with pytest.raises(FileNotFoundError):
            store.read("nothing")


class TestSharedFolder:
    def test_materialise_writes_to_shared_folder(self, spark):
        files = materialise(spark.range(3)).inputFiles()
        assert files and all(
            get_shared_folder(spark).path.removeprefix("file:") in f for f in files
        )

    def test_cleanup_deletes_only_its_own_intermediates(self, spark):
        input_df = materialise(spark.range(3))
        intermediates = []

        def build_union():
            intermediates.append(materialise(input_df.union(input_df)))
            return intermediates[0]

        assert (
            materialise_with_cleanup(spark, build_union).count() == 6
            and input_df.count() == 3
        )
        assert not any(
            Location(spark, file).exists() for file in intermediates[0].inputFiles()
        )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
        )
        assert get_shared_folder(session).path == "hdfs:///work/cohortloom"
