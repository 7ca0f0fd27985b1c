"""Runs that follow one another, runs that break off, and the options of the settings."""

from __future__ import annotations

import os
from datetime import date, datetime
from functools import partial

import pytest

from tests.support import legacy_workbook as xls
from tests.support.awkward import VENDOR_RULE_ROWS
from tests.support.builders import add_rows, csv_bytes, mail_bytes, stored
from tests.support.compare import assert_rows_equal, records, to_sorted_tuples
from tests.support.shop import (
    INPUT_TABLES,
    LONG_ROWS,
    PANEL_ROWS,
    land,
    create_base_tables,
)
from tillfeed import cli, schemas
from tillfeed.jobs import files, intake, lines, mail
from tillfeed.parallel import run_concurrently
from tillfeed.sinks import tables
from tillfeed.sinks.lake import Lake


def run_scenario_concurrently(spark, tmp_path, scenario, *jobs) -> None:
    """Take several jobs through a scenario at once, each with a shop and a folder of its own."""

    def take(job) -> None:
        folder = tmp_path / job.__name__
        scenario(spark, create_base_tables(folder / "shop"), folder, job)

    run_concurrently(spark, *(partial(take, job) for job in jobs))


def test_an_added_product_may_be_listed_later_but_its_id_not_reused(
    spark, shop, tmp_path
):
    lake = Lake(spark, tmp_path / "out")
    panel = csv_bytes([*PANEL_ROWS, ["North Metro", "202601", "778", "9"]])
    land(shop, 1, {"panelith/p.csv": panel})
    files.transform_syndicated_feed(spark, shop, lake.root)
    first, second = to_sorted_tuples(
        lake.read(tables.NEW_PRODUCT_ALERTS), *schemas.DIM_PRODUCT.columns
    )
    add_rows(shop, schemas.DIM_PRODUCT, [first])
    land(shop, 2, {"panelith/q.csv": panel})
    assert files.transform_syndicated_feed(spark, shop, lake.root).count() == 6
    add_rows(shop, schemas.DIM_PRODUCT, [(second[0], "another barcode")])
    land(shop, 3, {"panelith/r.csv": panel})
    with pytest.raises(ValueError, match=f"prod_id {second[0]}"):
        files.transform_syndicated_feed(spark, shop, lake.root)


def check_late_run_and_failed_write(spark, shop, tmp_path, job):
    # The notice is made up for the test.
    notice = mail_bytes(
        "notify@panelith.example", body="Your Weekly Panel is now available"
    )
    add_rows(shop, schemas.STORED_OBJECTS, [stored(1, "mail/n", notice)])
    out_dir = tmp_path / "out"
    volume = tmp_path / "volume"
    (out_dir / "pos-files").mkdir(parents=True)
    (out_dir / "pos-files/panelith").symlink_to(volume)

    def outcome() -> list:
        return [
            row.get("status", row.get("n_rows"))
            for row in records(job(spark, shop, out_dir))
        ]

    assert outcome() == (["no_run"] if job is mail.fetch_notified_reports else [])
    run = (
        5,
        "Weekly Panel",
        "Run Complete",
        datetime(2026, 1, 1),
        "p.csv",
        csv_bytes(PANEL_ROWS),
    )
    add_rows(shop, schemas.REPORT_RUNS, [run, run])
    is_chain = job.__name__.endswith("to_fact")
    assert outcome() == ([] if is_chain else ["landing_failed"])
    volume.mkdir()
    assert outcome() == outcome() == [2 if is_chain else "landed"]
    assert [path.name for path in volume.glob("*/*")] == ["p.csv"]
    assert not Lake(spark, out_dir).pending(
        tables.MAIL_JOURNAL.folder, tables.PROPAGATED_MARKER
    )


def check_late_run_of_recurring_report(spark, shop, tmp_path, job):
    # The notice is made up for the test.
    notice = mail_bytes(
        "notify@panelith.example", body="Your Weekly Panel is now available"
    )
    add_rows(shop, schemas.STORED_OBJECTS, [stored(1, "mail/n", notice)])
    out_dir = tmp_path / "out"
    is_chain = job.__name__.endswith("to_fact")

    def outcome_with(run_id: int, ended_at: datetime) -> list:
        run = (run_id, "Weekly Panel", "Run Complete", ended_at, f"{run_id}.csv")
        add_rows(shop, schemas.REPORT_RUNS, [(*run, csv_bytes(PANEL_ROWS))])
        return [
            row.get("run_id", row.get("n_rows"))
            for row in records(job(spark, shop, out_dir))
        ]

    assert outcome_with(14, datetime(2025, 12, 25)) == [2 if is_chain else 14]
    assert outcome_with(15, datetime(2026, 1, 1)) == [4 if is_chain else 15]
    assert outcome_with(13, datetime(2025, 12, 18)) == [4 if is_chain else 15]
    landed = (out_dir / "pos-files/panelith").glob("*/*")
    assert sorted(path.name for path in landed) == ["14.csv", "15.csv"]


def test_the_quarantine_says_what_was_wrong(spark, shop, tmp_path):
    sound = csv_bytes(LONG_ROWS)
    # Each file is damaged on purpose.
    faults = [
        b"\xff",
        *(sound.replace(*change) for change in [(b"Day", b"Tag"), (b"1/6/", b"x")]),
    ]
    faults.append(sound.replace(b",5\r", b",$5\r").replace(b",7\r", b",$7\r"))
    land(shop, 1, {f"alpha/{n}.csv": content for n, content in enumerate(faults)})
    files.validate_landed_files(spark, shop, tmp_path)
    quarantine = Lake(spark, tmp_path / "validation").read(tables.QUARANTINE)
    details = dict(to_sorted_tuples(quarantine, "reason", "detail"))
    assert details.pop("unreadable").startswith("UnicodeDecodeError")
    header = "Tag|Shop|Town|ZIP|Code|Takings"
    assert details == {"missing_column": header, "bad_date": "x2026", "bad_sales": "$5"}


def test_other_date_spellings_reach_the_jobs_on_lines(spark, shop):
    line = {"file_id": 1, "vendor": "bravo", "trans_date": "06.01.2026"}
    add_rows(shop, schemas.FEED_LINES, [line])
    for job in (lines.stamp_week_ending, lines.backfill_wide_weeks):
        stamped = job(spark, shop, date_formats=["dd.MM.yyyy"])
        assert to_sorted_tuples(stamped, "week_ending") == [(date(2026, 1, 3),)]


def test_no_vendor_is_scored_without_rules(spark, tmp_path):
    # The message is made up for the test.
    add_rows(
        tmp_path,
        schemas.STORED_OBJECTS,
        [stored(1, "mail/m", mail_bytes("a@b.example"))],
    )
    add_rows(tmp_path, schemas.FEED_RULES)
    assert mail.score_vendors(spark, tmp_path).collect() == []


def test_a_second_backfill_adds_no_rows(spark, awkward_dir, tmp_path):
    first, second = (
        lines.backfill_wide_weeks(spark, awkward_dir, tmp_path) for _ in range(2)
    )
    assert_rows_equal(second, first)
    assert list(
        tmp_path.glob("backfilled_rows.parquet/*/vendor=*/week_ending=*/*.parquet")
    )


@pytest.mark.parametrize("job", [lines.stamp_week_ending, lines.conform_measures])
def test_every_dropped_file_is_recorded(spark, awkward_dir, tmp_path, job):
    kept = job(spark, awkward_dir, tmp_path).select(*schemas.FILE_KEY)
    offered = spark.read.parquet(f"{awkward_dir}/feed_lines.parquet").select(
        *schemas.FILE_KEY
    )
    recorded = Lake(spark, tmp_path).read(tables.REJECTED_FILES)
    assert not recorded.isEmpty()
    assert_rows_equal(offered.subtract(kept), recorded)


def test_options_for_strict_matching_binary_workbooks_and_fixed_headers(
    spark, shop, tmp_path
):
    unique_leads = [["Title"], *LONG_ROWS[:2]]
    deliveries = {
        "alpha/old.xls": xls.build_xls_workbook(xls.encode_text_cells(LONG_ROWS)),
        "alpha/unknown.csv": csv_bytes(
            [*LONG_ROWS, ["1/6/2026", "8", "", "", "404", "5"]]
        ),
        "alpha/short.csv": csv_bytes(unique_leads),
        "fixed/short.csv": csv_bytes(unique_leads),
    }
    land(shop, 1, deliveries)
    lake = Lake(spark, tmp_path / "out")
    options = {"formats": ("csv", "xls"), "reject_unmatched": True}
    rows = files.transform_long_feed(spark, shop, lake.root, **options)
    assert to_sorted_tuples(rows, "object_id", "row_idx") == [(1, 1), (1, 2), (4, 2)]
    rejects = to_sorted_tuples(lake.read(tables.QUARANTINE), "file_id", "reason")
    assert rejects == [(2, "unmatched_products"), (3, "no_header")]
    assert {
        code
        for (code,) in to_sorted_tuples(lake.read(schemas.DIM_LOCATION), "store_code")
    } == {"7"}


def test_files_that_were_not_accepted_can_be_tried_again(spark, shop, tmp_path):
    sound = csv_bytes(LONG_ROWS)
    dotted = sound.replace(b"1/6/2026", b"06.01.2026")
    land(
        shop, 1, {"alpha/a.csv": sound, "alpha/b.csv": dotted, "alpha/t/b.csv": dotted}
    )
    assert files.transform_long_feed(spark, shop, tmp_path / "out").count() == 2
    options = {"retry_rejected": True, "date_formats": ["dd.MM.yyyy"]}
    for _ in range(2):
        rows = files.transform_long_feed(spark, shop, tmp_path / "out", **options)
        assert to_sorted_tuples(rows, "object_id") == [(1,), (1,), (2,), (2,)]


def test_an_attachment_that_failed_to_land_is_landed_by_the_next_run(
    spark, shop, tmp_path
):
    # The message is made up for the test.
    message = mail_bytes(
        "feed@alpha.example", attachments=[("logo.png", b"1"), ("pos.csv", b"2")]
    )
    add_rows(shop, schemas.STORED_OBJECTS, [stored(1, "mail/m", message)])
    (tmp_path / "out/pos-files").mkdir(parents=True)
    (tmp_path / "out/pos-files/alpha").symlink_to(tmp_path / "volume")
    events = [(-1, "email_processed"), (0, "file_skipped"), (1, "upload_error")]
    assert (
        to_sorted_tuples(
            mail.mail_event_log(spark, shop, tmp_path / "out"), "position", "event"
        )
        == events
    )
    (tmp_path / "volume").mkdir()
    for _ in range(2):
        log = mail.mail_event_log(spark, shop, tmp_path / "out")
        assert to_sorted_tuples(log, "position", "event") == sorted(
            [*events, (1, "file_uploaded")]
        )


def test_binary_workbooks_give_cells_or_an_error(spark, shop):
    content = xls.build_xls_workbook(xls.encode_text_cells([["a", "NA", "c"]]))
    land(shop, 1, {"alpha/old.XLS": content, "alpha/stub.xls": content[:512]})
    older = xls.build_xls_workbook(xls.encode_text_cells([[], ["b"]]))
    add_rows(
        shop, schemas.LEGACY_OBJECTS, [stored(1, "pos-files/alpha/older.xls", older)]
    )
    grid = files.read_legacy_workbooks(spark, shop)
    assert to_sorted_tuples(grid.withColumn("error", grid.error.isNotNull())) == [
        ("legacy_objects", 1, 1, 0, "b", False),
        ("stored_objects", 1, 0, 0, "a", False),
        ("stored_objects", 1, 0, 2, "c", False),
        ("stored_objects", 2, -1, -1, None, True),
    ]
    assert to_sorted_tuples(files.read_legacy_store(spark, shop)) == [
        (1, 1, 0, "b", None)
    ]


def test_a_file_of_many_blocks_is_mapped_by_its_one_header(spark, shop):
    land(
        shop,
        1,
        {"alpha/long.csv": csv_bytes([["Title"], *LONG_ROWS, *LONG_ROWS[1:] * 1_300])},
    )
    counts = files.map_feed_columns(spark, shop).groupBy("sales", "county").count()
    assert to_sorted_tuples(counts) == [("5", None, 1301), ("7", None, 1301)]


@pytest.mark.parametrize("job", [intake.import_folder, intake.stream_import_folder])
def test_a_folder_is_imported_oldest_first_and_once(spark, tmp_path, job):
    def put(name: str, day: int) -> None:
        path = tmp_path / "my bucket" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"%d" % day)
        os.utime(path, (0, (day - 1) * 86_400))

    put("pos-files/alpha/a b+5%.csv", 10)
    put("mail/m1", 20)
    job(spark, tmp_path / "my bucket", tmp_path / "store")
    put("mail/late", 5)
    assert to_sorted_tuples(job(spark, tmp_path / "my bucket", tmp_path / "store")) == [
        (1, "pos-files/alpha/a+b%2B5%25.csv", datetime(1970, 1, 10), b"10"),
        (2, "mail/m1", datetime(1970, 1, 20), b"20"),
        (3, "mail/late", datetime(1970, 1, 5), b"5"),
    ]


@pytest.mark.parametrize("job", [intake.import_folder, intake.stream_import_folder])
def test_empty_hidden_and_changed_files_are_imported_too(spark, shop, tmp_path, job):
    bucket = tmp_path / "bucket"
    store = tmp_path / "store"
    contents = {
        "pos-files/alpha/_week1.csv": csv_bytes(LONG_ROWS),
        "mail/m": b"",
        ".a/.b": b"1",
    }
    for name, content in {
        **contents,
        f"mail/.{'0' * 32}.tmp": b"",
        "_drafts/x": b"",
    }.items():
        (bucket / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket / name).write_bytes(content)
    assert (
        dict(to_sorted_tuples(job(spark, bucket, store), "object_key", "content"))
        == contents
    )
    add_rows(store, schemas.FEED_RULES, VENDOR_RULE_ROWS)
    assert to_sorted_tuples(files.validate_landed_files(spark, store), "n_lines") == [
        (2,)
    ]
    assert to_sorted_tuples(mail.route_mail(spark, store), "status") == [
        ("empty_email",)
    ]
    (bucket / ".a/.b").write_bytes(b"2")
    assert to_sorted_tuples(
        job(spark, bucket, store).filter("object_id > 3"), "content"
    ) == [(b"2",)]


@pytest.mark.parametrize(
    ("job", "empty", "message"),
    [
        (mail.route_mail, schemas.FEED_RULES, "no vendor rules"),
        (mail.expand_feed_rules, schemas.FEED_RULES, "no vendor rules"),
        (lines.match_products, schemas.DIM_PRODUCT, "dim_product is empty"),
        (files.transform_long_feed, schemas.DIM_PRODUCT, "dim_product is empty"),
    ],
)
def test_jobs_stop_without_rules_or_products(spark, tmp_path, job, empty, message):
    for table in INPUT_TABLES:
        add_rows(
            tmp_path,
            table,
            VENDOR_RULE_ROWS if table == schemas.FEED_RULES != empty else (),
        )
    with pytest.raises(ValueError, match=message):
        job(spark, tmp_path)


def test_the_command_line_runs_a_job_with_options(spark, awkward_dir, tmp_path):
    result = str(tmp_path / "result")
    cli.main(
        [
            "recent_loaded_weeks",
            awkward_dir,
            "--set",
            "recent_weeks=2",
            "--save",
            result,
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(result).select("recency").distinct()
    ) == [(1,), (2,)]
    with pytest.raises(SystemExit):
        cli.main(["parse_mail", awkward_dir, "--every", "1 minute"])
