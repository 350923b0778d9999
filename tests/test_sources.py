"""Tests for CSV round trips, batch tables and scratch storage."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from duebook import Ledger, enrich_invoices, schema
from duebook.sources import csv_files, scratch
from duebook.sources.batch_tables import BatchLog, UpsertTable
from duebook.sources.branch_exports import read_lines
from duebook.sources.ledger import read_invoices
from tests.builders import create_df, invoices, values, write_parquet
from tests.comparison import assert_same_rows
from tests.interruptions import InjectedFailure, corrupt_files
from tests.session_settings import configured

CSV_HEADER = ",".join(schema.REQUIRED_COLUMNS)
CSV_ROW_TEMPLATE = (
    "007,2025-01-01,2025-01-02,2025-02-01,,{amount},0,USD,Open,V,,Net 30,0,"
)
VERSIONED_SCHEMA = {"key": "string", "version": "int"}


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        *" \t\n\r\"\\,#;'é",
        "\r\n",
        '""',
        "NA",
        "null",
        "007",
        "e\u0301",
        "\ufeff",
        "🧾",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [
        *zip(texts, reversed(texts), strict=True),
        ("x" * 100_000, None),
        (None, None),
    ]
    csv_schema = {"first": "string", "last": "string"}
    csv_files.write_csv(create_df(spark, csv_schema, [*rows, ("", "x")]), str(tmp_path))
    actual_df = csv_files.read_csv(spark, str(tmp_path), csv_schema)
    assert_same_rows(actual_df.collect(), [*rows, (None, "x")])


@pytest.mark.parametrize("block_bytes", [100, 10_000_000])
def test_compressed_csv_is_smaller_and_round_trips(spark, tmp_path, block_bytes):
    rows = [(f"{n:05d}", ' a,"b"\r\n\\é\n') for n in range(1000)]
    csv_schema = {"first": "string", "last": "string"}
    csv_files.write_csv(
        create_df(spark, csv_schema, rows).coalesce(1), str(tmp_path), compressed=True
    )
    assert (
        0 < sum(file.stat().st_size for file in tmp_path.glob("part-*")) < 5 * len(rows)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        assert_same_rows(
            csv_files.read_csv(spark, str(tmp_path), csv_schema).collect(), rows
        )


def test_csv_round_trip_preserves_enriched_invoices(spark, data_dir, tmp_path):
    enriched_df = enrich_invoices(Ledger(spark, str(data_dir / "sf0.001")).invoices)
    csv_files.write_csv(enriched_df, str(tmp_path))
    actual_df = csv_files.read_enriched_csv(spark, str(tmp_path))
    assert actual_df.dtypes == enriched_df.dtypes
    assert_same_rows(actual_df.collect(), enriched_df.replace("", None).collect())


def test_reads_csv_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        f"{CSV_HEADER}\r\n{CSV_ROW_TEMPLATE.format(amount='1.5')}\r\n".encode(
            "utf-8-sig"
        )
    )
    columns = "invoice_num", "invoice_amount", "discount_due_date"
    assert values(read_invoices(spark, str(path)), *columns) == [("007", 1.5, None)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [3000, 10_000_000])
def test_multiline_csv_is_read_correctly_across_partitions(
    spark, tmp_path, ending, block_bytes
):
    rng = random.Random(1)
    tokens = [*' \t\n\r"\\,#é', "\r\n", "\n\n", '""', "x"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1000)]
    rows = [
        *zip(texts, reversed(texts), strict=True),
        ("a\r\n" * 3000, None),
        (None, None),
    ]
    path = tmp_path / "export.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("first", "la.st"), *rows, ()]
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        actual_df = csv_files.read_csv(spark, str(path), {})
        actual_rows = actual_df.selectExpr("*", "spark_partition_id()").collect()
    assert actual_df.columns == ["first", "la.st"]
    assert_same_rows([row[:2] for row in actual_rows], rows)
    assert (len({row[2] for row in actual_rows}) > 2) == (
        block_bytes < path.stat().st_size
    )


@pytest.mark.parametrize(
    ("second_file", "complaint"),
    [
        ("y,x\n2,1\n", "same header"),
        ('x,y\n1,"2\n', "Unclosed quote"),
        ("x,y\n1\n", "MALFORMED"),
    ],
)
def test_large_malformed_csv_input_raises_on_read(
    spark, tmp_path, second_file, complaint
):
    (tmp_path / "a.csv").write_text("x,y\n" + "1,2\n" * 1000)
    (tmp_path / "b.csv").write_text(second_file)
    with (
        configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}),
        pytest.raises(Exception, match=complaint),
    ):
        csv_files.read_csv(spark, str(tmp_path), {}).collect()


def test_non_multiline_csv_is_split_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "\n".join(
            [CSV_HEADER, *[CSV_ROW_TEMPLATE.format(amount=n) for n in range(200)]]
        )
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        invoices_df = read_invoices(spark, str(path), multiline=False)
        partition_by_amount = dict(
            values(invoices_df.selectExpr("invoice_amount", "spark_partition_id()"))
        )
    assert sorted(partition_by_amount) == list(range(200))
    assert len(set(partition_by_amount.values())) > 1


def test_schema_validation_reports_table_and_missing_columns(spark, tmp_path):
    write_parquet(tmp_path / "ap_fx_rates.parquet", {"currency": "string"}, [])
    with pytest.raises(
        ValueError, match="ap_fx_rates.parquet lacks .*: rate_date, rate_to_usd"
    ):
        Ledger(spark, str(tmp_path)).check_layouts()


def test_malformed_amount_raises_on_read(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(f"{CSV_HEADER}\n{CSV_ROW_TEMPLATE.format(amount='ten')}\n")
    with pytest.raises(Exception, match="invoice_amount is not an amount: ten"):
        read_invoices(spark, str(path)).collect()


def test_mismatched_csv_headers_raise_on_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), {}).collect()


def test_write_csv_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="Refusing to replace"):
            csv_files.write_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


def test_floating_point_parquet_amounts_are_cast_to_decimal(spark, tmp_path):
    path = str(tmp_path / "export.parquet")
    raw_df = invoices(spark, {}).selectExpr(
        "* EXCEPT (amount_paid)", "0.1D + 0.2D AS amount_paid"
    )
    raw_df.write.parquet(path)
    assert values(read_invoices(spark, path), "amount_paid") == [0.3]


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, at_either_size
):
    (tmp_path / "export.csv").write_text("".join(f"line {n}\n" for n in range(1, 501)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        lines = values(read_lines(spark, str(tmp_path)), "line_no", "line_text")
    assert sorted(lines) == [(n, f"line {n}") for n in range(1, 501)]


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), VERSIONED_SCHEMA)
    assert log.read().dtypes == list(VERSIONED_SCHEMA.items())
    log.append("1", create_df(spark, VERSIONED_SCHEMA, [("a", 1)]))
    log.append("1", create_df(spark, VERSIONED_SCHEMA, [("replayed", 1)]))
    create_df(spark, VERSIONED_SCHEMA, [("unfinished", 2)]).write.parquet(
        str(tmp_path / "batch=2")
    )
    assert values(log.read(), "key") == ["a"]
    log.append("2", create_df(spark, VERSIONED_SCHEMA, [("b", 2)]))
    assert sorted(values(log.read(), "key")) == ["a", "b"]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        BatchLog(spark, str(tmp_path), VERSIONED_SCHEMA).append(
            "1/../2", create_df(spark, VERSIONED_SCHEMA, [])
        )


def test_truncated_version_file_is_ignored(spark, tmp_path):
    BatchLog(spark, str(tmp_path), VERSIONED_SCHEMA).append(
        "1", create_df(spark, VERSIONED_SCHEMA, [("a", 1)])
    )
    (tmp_path / "_versions" / "2").write_text('{"1": false, "2"')
    log = BatchLog(spark, str(tmp_path), VERSIONED_SCHEMA)
    assert log.batches() == ["1"]
    log.append("2", create_df(spark, VERSIONED_SCHEMA, [("b", 2)]))
    assert BatchLog(spark, str(tmp_path), VERSIONED_SCHEMA).batches() == ["1", "2"]


def test_compaction_preserves_upserts_and_retires_old_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchLog, "COMBINE_EVERY", 2)
    table = UpsertTable(spark, str(tmp_path), VERSIONED_SCHEMA, "key", ["version"])
    table.load(
        create_df(
            spark,
            VERSIONED_SCHEMA,
            [(key, None) for key in ("a", "a", "kept", "kept", None)],
        )
    )
    upserts = [("a", 5), ("b", 1), ("b", 2), ("c", 1), ("a", 4), ("c", 3), ("b", 0)]
    for batch_id, row in enumerate(upserts):
        table.merge(str(batch_id), create_df(spark, VERSIONED_SCHEMA, [row]))
    table.merge("0", create_df(spark, VERSIONED_SCHEMA, [("replayed", 9)]))
    expected = [
        ("a", 5),
        ("b", 2),
        ("c", 3),
        ("kept", None),
        ("kept", None),
        (None, None),
    ]
    assert_same_rows(table.read().collect(), expected)

    retired_dirs = table.retired_folders()
    assert {f"{tmp_path}/base/batch=loaded", f"{tmp_path}/merged/batch=5"} < set(
        retired_dirs
    )
    assert not any(
        f"{folder}/" in file
        for folder in retired_dirs
        for file in table.read().inputFiles()
    )


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), VERSIONED_SCHEMA, "key", ["version"])
    table.load(create_df(spark, VERSIONED_SCHEMA, [(str(n), None) for n in range(200)]))
    assert corrupt_files(tmp_path, unless=lambda row: row["key"] == "7") > 10
    assert values(table.read(create_df(spark, {"key": "string"}, [("7",)]))) == [
        ("7", None)
    ]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with (
        configured(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        configured(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}),
    ):
        materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_dirs_even_on_failure(spark):
    before_dir = Path(scratch.create_scratch_folder(spark))
    with pytest.raises(InjectedFailure), scratch.scratch_scope():
        outer_dir = Path(scratch.create_scratch_folder(spark))
        with scratch.scratch_scope():
            inner_dir = Path(scratch.create_scratch_folder(spark))
        assert (outer_dir.exists(), inner_dir.exists()) == (True, False)
        raise InjectedFailure
    after_dir = Path(scratch.create_scratch_folder(spark))
    assert [folder.exists() for folder in (before_dir, outer_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_scratch_storage_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(spark)


def test_working_table_is_removed_only_when_owning_scope_exits(spark):
    with scratch.scratch_scope():
        working_table = scratch.WorkingTable()
        with scratch.scratch_scope():
            temp_df = scratch.materialize(spark.range(3))
            state_df = working_table.replace(temp_df)
        temp_file, state_file = (
            Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, state_df)
        )
        assert state_df.count() == 3 and state_file.exists() and not temp_file.exists()
    assert not state_file.exists()
