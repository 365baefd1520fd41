from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import PaymentFeatures, cli, runtime
from riskloom.errors import MissingColumnsError
from riskloom.operators.scaling import fit_scalers
from riskloom.queries import files, scores
from riskloom.sources.exports import export_csv
from riskloom.sources.folders import StoredTable, read_published
from riskloom.sources.readers import (
    Files,
    read_cards,
    read_payments,
    detect_source_layout,
)
from riskloom.sources.requests import parse_requests
from riskloom.sources.schemas import load_table, table_path
from riskloom.sources.uploads import read_lines
from tests.support import assert_same_rows, collect_column, configured, table, tuples

CARD_HEADER = "Time," + ",".join(f"V{n}" for n in range(1, 11)) + ",Amount,Class"


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    texts = [
        "a\rb",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "\ufeffx",
        "\t",
        "a\0b",
    ]
    texts += ["text", "NaN", "null"]
    timestamp = datetime(1500, 3, 9, 2, 30, 0, 1)
    rows = [(text, 0.1 + n * 1e17, timestamp) for n, text in enumerate(texts)] + [
        (None,) * 3
    ]
    df = table(spark, rows, "text STRING, amount DOUBLE, at TIMESTAMP_NTZ")
    assert set(tuples(export_csv(df, str(tmp_path)))) == set(rows)


def test_json_export_writes_json_lines_and_overwrites_on_rerun(
    spark, tiny_data, odd_data, tmp_path
):
    scores.export_scores_json(spark, tiny_data, str(tmp_path))
    count = scores.export_scores_json(spark, odd_data, str(tmp_path)).count()
    assert spark.read.json(str(tmp_path)).count() == count == 203
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == count
    records = [
        json.loads(line) for part in tmp_path.glob("*.json") for line in part.open()
    ]
    assert len(records) == count and len(records[0]) == 7


def test_export_preserves_unrelated_files_and_leaves_output_unchanged_on_failure(
    spark, tmp_path
):
    unrelated_file = tmp_path / "part-00000-of-someone-else.csv"
    export_csv(spark.range(10), str(tmp_path))
    unrelated_file.write_text("id\n99\n")
    assert sorted(tuples(export_csv(spark.range(20, 22), str(tmp_path)))) == [
        (20,),
        (21,),
    ]
    with pytest.raises(Exception, match="made-up failure"):
        export_csv(
            spark.range(8).where("raise_error('made-up failure') IS NULL"),
            str(tmp_path),
        )
    assert collect_column(spark.read.csv(str(tmp_path), header=True), "id", "id") == [
        "20",
        "21",
        "99",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "with space"), "id BIGINT")
    assert stored_table.read().isEmpty()
    stored_table.append(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        stored_table.replace(
            spark.range(8).where("id < 7 OR raise_error('made-up failure') IS NULL")
        )
    stored_table.append(spark.range(2, 3))
    assert collect_column(stored_table.read(), "id", "id") == [0, 1, 2]


def test_read_payments_is_consistent_across_source_types(spark, odd_data, tmp_path):
    exported_df = export_csv(
        load_table(spark, odd_data, "transactions"), f"{tmp_path}/csv"
    )
    exported_df.write.parquet(f"{tmp_path}/parquet")
    exported_df.createOrReplaceTempView("exported_payments")
    csv_source = Files(f"{tmp_path}/csv", quoted_line_breaks=True)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        for source in (
            csv_source,
            f"{tmp_path}/parquet",
            "exported_payments",
            exported_df,
        ):
            assert_same_rows(tuples(read_payments(spark, source)), tuples(exported_df))


def test_read_payments_applies_ingest_csv_parsing_rules(spark, tmp_path):
    # The malformed lines and values are synthetic.
    (tmp_path / "in").mkdir()
    lines = [
        "a,1.5,2025-03-09T02:30:00",
        "short,2",
        '"stray,3,',
        "b,Infinity,2025",
        "c,12d,,extra",
    ]
    (tmp_path / "in/1.csv").write_text(
        "\n".join(["transaction_id,amount,timestamp", *lines])
    )
    (tmp_path / "in/2.csv").write_text(
        "amount,note,transaction_id\n4,x,reordered\n12d,y,d\n"
    )
    (tmp_path / "in/3.csv").write_text("amount\n5\n")
    with pytest.warns(UserWarning, match="2 broken CSV lines"):
        payments_df = read_payments(
            spark, Files(f"{tmp_path}/in", quarantine=str(tmp_path))
        )
    without_time = [
        ("short", 2.0),
        ("b", None),
        ("reordered", 4.0),
        ("d", None),
        ("txn_5", 5.0),
    ]
    expected = [
        ("a", 1.5, datetime(2025, 3, 9, 2, 30)),
        *((*row, None) for row in without_time),
    ]
    assert_same_rows(tuples(payments_df), expected)
    rejected_df = read_published(spark, str(tmp_path), "rejected_lines")
    assert collect_column(rejected_df, "line_no", "line_no") == [3, 5]


@pytest.mark.parametrize("amount", [math.inf, 1e200])
def test_fit_rejects_unscalable_amounts(spark, amount):
    payments_df = table(spark, [(1.0,), (2.0,), (amount,)], "amount DOUBLE")
    with pytest.raises(ValueError, match="cannot be scaled"):
        PaymentFeatures().fit(payments_df)
    with pytest.raises(ValueError, match="cannot be scaled"):
        fit_scalers(payments_df, ["amount"])


def test_missing_transaction_ids_are_generated_from_row_position(spark, tmp_path):
    for name, amounts in {"a.csv": range(20), "b.csv": range(20, 300)}.items():
        lines = [f"{amount},2025-03-09T02:30:00" for amount in amounts]
        (tmp_path / name).write_text("\r\n".join(["amount,timestamp", *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        payments_df = read_payments(spark, str(tmp_path), in_arrival_order=True)
    timestamp = datetime(2025, 3, 9, 2, 30)
    assert_same_rows(
        tuples(payments_df), [(float(n), timestamp, f"txn_{n}", n) for n in range(300)]
    )


def test_source_layout_is_detected_from_columns(spark, tiny_data, tmp_path):
    (tmp_path / "cards.csv").write_text(f"{CARD_HEADER}\n{'1,' * 12}0\n")
    (tmp_path / "unlabelled.csv").write_text(CARD_HEADER.removesuffix(",Class"))
    assert detect_source_layout(spark, str(tmp_path / "cards.csv")) == "ulb_credit_card"
    assert (
        detect_source_layout(spark, table_path(tiny_data, "transactions"))
        == "synthetic_original"
    )
    assert detect_source_layout(spark, str(tmp_path / "unlabelled.csv")) == "unknown"
    assert detect_source_layout(spark, str(tmp_path / "nowhere.csv")) == "unknown"
    assert tuples(read_cards(spark, str(tmp_path / "cards.csv"))) == [
        (*[1.0] * 12, 0, 0)
    ]
    with pytest.raises(MissingColumnsError):
        read_cards(spark, str(tmp_path / "unlabelled.csv"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join("\n" if n % 7 == 3 else f"{n}\n" for n in range(900))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = tuples(read_lines(spark, str(tmp_path)))
    assert len({(name, line_no) for name, line_no, _ in lines}) == 1800
    assert all(
        text == ("" if line_no % 7 == 3 else str(line_no)) for _, line_no, text in lines
    )
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "nowhere"))


def test_ingest_routes_files_by_layout_and_quarantines_malformed_lines(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    # The malformed lines are synthetic.
    (landing_dir / "pay.csv").write_text(
        'customer_id,is_fraud\nc,0\n"cut\nc,0,extra\n\nd,1\n'
    )
    (landing_dir / "cards.csv").write_text(f"{CARD_HEADER}\n{'1,' * 12}1\n")
    (landing_dir / "short.csv").write_text(CARD_HEADER.replace("V7,", ""))
    assert cli.main(["ingest", "--data", str(landing_dir), "--output", output_dir]) == 0

    def read_output(name, *columns):
        return sorted(tuples(read_published(spark, output_dir, name).select(*columns)))

    assert read_output("payments/rows", "line_no", "transaction_id") == [
        (1, "txn_0"),
        (5, "txn_1"),
    ]
    assert read_output("payments/rejected_lines", "line_no", "reason") == [
        (2, "unclosed quote"),
        (3, "more fields than the header"),
    ]
    assert (["V7"],) in read_output("cards/refused_files", "missing_columns")
    assert read_output("cards/class_balance", "total", "frauds", "legitimate") == [
        (1, 1, 0)
    ]
    assert read_cards(spark, f"{output_dir}/cards/rows").first().row_id == 0


def test_invalid_requests_are_quarantined_with_their_payloads(
    spark, odd_data, tmp_path
):
    invalid_df = files.parse_score_requests(spark, odd_data, str(tmp_path)).where(
        "NOT is_valid"
    )
    raw_df = (
        load_table(spark, odd_data, "score_requests")
        .select("request_id", "payload")
        .distinct()
    )
    expected = tuples(raw_df.join(invalid_df, "request_id", "semi"))
    assert_same_rows(
        tuples(read_published(spark, str(tmp_path), "quarantine")), expected
    )


def test_parse_requests_keeps_last_duplicate_key_and_rejects_nan(spark):
    payloads = ['{"amount": "x", "amount": 2}', '{"amount": NaN}']
    parsed_df = parse_requests(
        table(spark, enumerate(payloads), "request_id BIGINT, payload STRING")
    )
    assert sorted(tuples(parsed_df.select("request_id", "is_valid", "amount"))) == [
        (0, True, 2.0),
        (1, False, None),
    ]


def test_json_object_timestamp_does_not_invalidate_request(spark):
    payload = '{"amount": 1, "timestamp": {"a": 1, "a": 2}}'
    parsed_df = parse_requests(
        table(spark, [(0, payload)], "request_id BIGINT, payload STRING")
    )
    assert tuples(parsed_df.select("is_valid", "amount", "txn_time")) == [
        (True, 1.0, None)
    ]


def test_job_cleans_up_only_its_own_scratch_files(spark, tiny_data, tmp_path):
    def list_scratch_files():
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {
            folder / name
            for folder, _, names in checkpoint_dir.walk()
            for name in names
        }

    export_csv(load_table(spark, tiny_data, "card_transactions"), f"{tmp_path}/in")
    existing_df = runtime.materialize(spark.range(3))
    files_before = list_scratch_files()
    args = ["--data", f"{tmp_path}/in", "--output", f"{tmp_path}/model", "--trees", "2"]
    assert cli.main(["train", *args]) == 0
    assert list_scratch_files() <= files_before and existing_df.count() == 3


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert runtime.new_output_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))
