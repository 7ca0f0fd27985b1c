"""Compare jobs that parse mail, archives or feed files with the sequential reference implementation."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from hashlib import sha256

import pytest

from tests.support.compare import assert_rows_equal, records
from tests.support.one_by_one import NOTIFIER_ADDRESS, parse_csv_records, unpack_archive
from tillfeed.jobs import files, mail, streams
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake


def list_landed_files(out_dir) -> set[tuple]:
    return {
        (path.parts[-3], path.name, sha256(path.read_bytes()).hexdigest())
        for path in out_dir.glob("pos-files/*/*/*")
    }


def get_delivery_keys(rows, vendor=None) -> set[tuple]:
    return {
        (vendor or r["vendor"], r["file_name"], r["sha256"])
        for r in rows
        if r["sha256"]
    }


@pytest.mark.parametrize("job", [mail.parse_mail])
def test_parse_mail(run, one_by_one):
    assert_rows_equal(run.result, one_by_one.messages)


@pytest.mark.parametrize("job", [mail.list_mail_attachments])
def test_list_mail_attachments(run, one_by_one):
    assert_rows_equal(run.result, one_by_one.attachments)


@pytest.mark.parametrize("job", [mail.score_vendors])
def test_score_vendors(run, one_by_one):
    expected = [
        {**message, "vendor": vendor, "score": score}
        for message in one_by_one.messages
        for vendor, score in message["scores"].items()
        if message["sender"]
    ]
    assert_rows_equal(run.result, expected)


@pytest.mark.parametrize("job", [mail.route_mail, streams.stream_route_mail])
def test_routing_publishes_outcomes_requests_and_alerts(run, spark, one_by_one):
    messages = one_by_one.messages
    lake = Lake(spark, run.out_dir)
    assert_rows_equal(run.result, messages)
    requests_df = lake.read(tables.REPORT_REQUESTS).drop("batch_id")
    assert_rows_equal(
        requests_df, [message for message in messages if message["report_name"]]
    )
    alerts_df = lake.read(tables.UNKNOWN_VENDOR_ALERTS).drop("batch_id")
    zero_scores = [{"vendor": vendor, "score": 0} for vendor in one_by_one.vendors]
    unknown_vendor_messages = [
        message for message in messages if message["status"] == "unknown_vendor"
    ]
    assert_rows_equal(
        alerts_df,
        [{**message, "scores": zero_scores} for message in unknown_vendor_messages],
    )


@pytest.mark.parametrize("job", [mail.land_mail_attachments])
def test_land_mail_attachments(run, one_by_one):
    accepted_attachments = [part for part in one_by_one.attachments if part.get("kept")]
    assert_rows_equal(run.result, accepted_attachments)
    assert list_landed_files(run.out_dir) == get_delivery_keys(accepted_attachments)


@pytest.mark.parametrize("job", [mail.mail_event_log])
def test_mail_event_log(run, one_by_one):
    event_by_status = {
        "empty_email": "email_empty",
        "no_sender": "email_no_sender",
        "report_ready": "report_requested",
        "report_name_missing": "report_name_not_found",
        "unknown_vendor": "unknown_vendor",
        "processed": "email_processed",
    }
    expected = [
        {
            **message,
            "position": -1,
            "file_name": None,
            "event": event_by_status[message["status"]],
        }
        for message in one_by_one.messages
    ] + [
        {**part, "event": "file_uploaded" if part["kept"] else "file_skipped"}
        for part in one_by_one.attachments
        if "kept" in part
    ]
    timestamped_events = [
        {**event, "event_at": event["modified_at"]} for event in expected
    ]
    assert_rows_equal(run.result.drop("event_json"), timestamped_events)
    rows = records(run.result)
    for row in rows:
        payload = json.loads(row["event_json"])
        assert datetime.fromisoformat(payload["timestamp"]) == row["event_at"]
        assert all(
            payload.get(key) == row[key]
            for key in ("event", "object_id", "vendor", "file_name")
        )
    log_paths = run.out_dir.glob("mail_events/*/part-*")
    log_lines = [line for path in log_paths for line in path.read_text().splitlines()]
    assert sorted(log_lines) == sorted(row["event_json"] for row in rows)


@pytest.mark.parametrize("job", [mail.unknown_sender_alerts])
def test_unknown_sender_alerts(run, spark, one_by_one):
    messages_by_sender = defaultdict(list)
    for message in sorted(
        one_by_one.messages, key=lambda m: (m["modified_at"], m["object_id"])
    ):
        if message["status"] == "unknown_vendor":
            messages_by_sender[message["sender"].lower()].append(message)
    expected = [
        {
            "sender": sender,
            "n_messages": len(messages),
            "n_attachments": sum(message["n_attachments"] for message in messages),
            "first_seen": messages[0]["modified_at"],
            "last_seen": messages[-1]["modified_at"],
            "latest_subject": messages[-1]["subject"].lower(),
            "message_ids": ",".join(
                sorted(message["message_id"] for message in messages)
            ),
        }
        for sender, messages in messages_by_sender.items()
    ]
    assert_rows_equal(run.result, expected)
    messages_df = Lake(spark, run.out_dir).read(tables.UNKNOWN_SENDER_MESSAGES)
    assert_rows_equal(
        messages_df.drop("batch_id", "scores"), sum(messages_by_sender.values(), [])
    )


@pytest.mark.parametrize("job", [mail.extract_report_names])
def test_extract_report_names(run, one_by_one):
    notices = [
        message
        for message in one_by_one.messages
        if NOTIFIER_ADDRESS in message["sender"].lower()
    ]
    assert_rows_equal(run.result, notices)


@pytest.mark.parametrize("job", [mail.latest_completed_runs])
def test_latest_completed_runs(run, one_by_one):
    notice_counts = Counter(
        m["report_name"].lower() for m in one_by_one.messages if m["report_name"]
    )
    expected = []
    for name, count in notice_counts.items():
        runs = one_by_one.finished_runs(name)
        latest_run = (
            runs[-1] if runs else dict.fromkeys(["run_id", "run_name", "ended_at"])
        )
        expected.append(
            {**latest_run, "report_name": name, "n_notices": count, "n_runs": len(runs)}
        )
    assert_rows_equal(run.result, expected)


@pytest.mark.parametrize("job", [mail.expand_report_archives])
def test_expand_report_archives_is_idempotent(run, spark, data_dir, one_by_one, job):
    expected = [
        member
        for report_run in one_by_one.runs
        for member in unpack_archive(report_run)
    ]
    assert_rows_equal(run.result, expected)
    assert_rows_equal(job(spark, data_dir, run.out_dir), expected)
    assert list_landed_files(run.out_dir) == get_delivery_keys(expected, "panelith")


@pytest.mark.parametrize("job", [mail.fetch_notified_reports])
def test_fetch_notified_reports_is_idempotent(run, spark, data_dir, one_by_one, job):
    assert_rows_equal(run.result, one_by_one.fetched)
    assert_rows_equal(job(spark, data_dir, run.out_dir), one_by_one.fetched)
    assert list_landed_files(run.out_dir) == get_delivery_keys(
        one_by_one.fetched, "panelith"
    )


@pytest.mark.parametrize(
    ("job", "kind"), [(files.read_csv_grid, "csv"), (files.read_workbook_grid, "xlsx")]
)
def test_grid_readers_return_cells_and_record_unreadable_files(
    run, spark, one_by_one, kind
):
    input_files = [file for file in one_by_one.landed if file["kind"] == kind]
    expected = [
        {**file, "row_idx": row_idx, "col_idx": col_idx, "cell": cell}
        for file in input_files
        for row_idx, cells in file["grid"].items()
        for col_idx, cell in cells.items()
    ]
    assert_rows_equal(run.result, expected)
    unreadable_df = Lake(spark, run.out_dir).read(tables.UNREADABLE_FILES)
    expected_unreadable = [file for file in input_files if not file["readable"]]
    assert_rows_equal(
        unreadable_df.selectExpr("file_id AS object_id"), expected_unreadable
    )


@pytest.mark.parametrize("job", [files.detect_header_rows])
def test_detect_header_rows(run, one_by_one):
    def format_header(file: dict) -> str | None:
        return None if file["header_idx"] is None else "|".join(file["header"].values())

    expected = [
        {**file, "header": format_header(file)}
        for file in one_by_one.landed
        if file["grid"]
    ]
    assert_rows_equal(run.result, expected)


@pytest.mark.parametrize(
    ("job", "is_wide"),
    [(files.map_feed_columns, False), (files.unpivot_wide_weeks, True)],
)
def test_mapped_and_unpivoted_lines_match_reference(run, one_by_one, is_wide):
    lines = [line for file in one_by_one.landed for line in file["lines"]]
    assert_rows_equal(
        run.result, [line for line in lines if ("col_idx" in line) == is_wide]
    )


@pytest.mark.parametrize("job", [files.header_drift])
def test_header_drift(run, one_by_one):
    drift_times = defaultdict(list)
    for file in one_by_one.landed:
        file_headers = {*file["header"].values()} - {""}
        mapped_headers = {*file["rules"]["columns"].values()}
        if (
            file["rules"]["layout"] in ("long", "syndicated")
            and file_headers & mapped_headers
        ):
            for header in file_headers ^ mapped_headers:
                kind = "missing" if header in mapped_headers else "unmapped"
                drift_times[file["vendor"], kind, header].append(file["modified_at"])
    expected = [
        (*key, len(times), min(times), max(times)) for key, times in drift_times.items()
    ]
    assert_rows_equal(
        run.result, [dict(zip(run.result.columns, row)) for row in expected]
    )


@pytest.mark.parametrize("job", [files.validate_landed_files])
def test_validate_landed_files(run, spark, one_by_one):
    landed_files = one_by_one.landed
    expected = [
        {**f, "n_lines": len(f["lines"]) * (f["verdict"] == "accepted")}
        for f in landed_files
    ]
    assert_rows_equal(run.result, expected)
    quarantine_df = Lake(spark, run.out_dir / "validation").read(tables.QUARANTINE)
    invalid_files = [
        f
        for f in landed_files
        if f["verdict"] not in ("accepted", "duplicate", "unconfigured")
    ]
    actual_df = quarantine_df.selectExpr(
        "file_id AS object_id", "reason AS verdict", "content"
    )
    assert_rows_equal(actual_df, invalid_files)


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (files.transform_long_feed, "long"),
        (files.transform_wide_feed, "wide"),
        (files.transform_syndicated_feed, "syndicated"),
    ],
)
def test_feed_transforms_return_and_write_canonical_rows(run, one_by_one, layout):
    expected = one_by_one.canonical_rows(one_by_one.landed, layout)
    assert_rows_equal(
        run.result.drop("prod_id") if layout == "syndicated" else run.result, expected
    )
    written_row_counts = {
        (path.parts[-4], int(path.parent.suffix[1:])): len(
            parse_csv_records(path.read_bytes())
        )
        - 1
        for path in run.out_dir.glob("pos_transformed/*/*/*/part-00000.csv")
    }
    assert written_row_counts == Counter(
        (row["vendor"], row["object_id"]) for row in expected
    )


@pytest.mark.parametrize("job", [streams.stream_transform_landing])
def test_stream_transform_landing(run, one_by_one):
    arrival_counts = Counter(
        (f["vendor"], f["file_name"], f["sha256"]) for f in one_by_one.landed
    )
    expected = [
        {
            **file,
            "n_arrivals": arrival_counts[
                file["vendor"], file["file_name"], file["sha256"]
            ],
            "week_ending": file["sales"][0]["week_ending"] if file["sales"] else None,
            "n_lines": len(file["sales"]),
        }
        for file in one_by_one.landed
        if file["verdict"] != "duplicate"
    ]
    assert_rows_equal(run.result, expected)


@pytest.mark.parametrize("job", [files.file_event_log])
def test_file_event_log(run, one_by_one):
    events = [json.loads(row.event_json) for row in run.result.collect()]
    assert sorted(
        (event["file_id"], event["event"], event["file_name"]) for event in events
    ) == [
        (file["object_id"], f"file_{file['verdict']}", file["file_name"])
        for file in one_by_one.landed
    ]
