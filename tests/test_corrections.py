"""Tests for dimension deduplication and file withdrawal, including reruns, replays and crashes."""

from __future__ import annotations

from datetime import date

from tests.support.builders import add_rows, make_df
from tests.support.compare import to_sorted_tuples
from tests.support.plans import explain
from tillfeed import schemas
from tillfeed.jobs import corrections
from tillfeed.plans.corrections import withdraw_files
from tillfeed.sinks import tables
from tillfeed.sinks.lake import INITIAL_BATCH, Lake

WEEK_ENDING = date(2026, 1, 3)
LOADED_TABLES = (tables.STAGING, tables.AUDIT, tables.LOADED_FACTS)


def test_merges_duplicate_dimension_rows_and_preserves_all_facts(
    spark, shop, tmp_path, crash_before
):
    products = [
        (2, "0111", "Mint", 7, " Cool "),
        (3, "\t", "MINT", None, " "),
        (4, None, " "),
    ]
    add_rows(shop, schemas.DIM_PRODUCT, products)
    add_rows(
        shop,
        schemas.DIM_LOCATION,
        [(1, 1, "A", "7", "1 Elm St", 5), (2, None, "a", "7")],
    )
    foreign_keys = [(1, 1), (1, 2), (2, 3), (None, 0), (9, None)]
    add_rows(shop, schemas.FACT_POS, [(*pair, WEEK_ENDING) for pair in foreign_keys])
    lake = Lake(spark, tmp_path / "out")
    with crash_before(tables.MERGED_FACTS):
        corrections.consolidate_star(spark, shop, lake.root)
    for _ in range(2):
        summary = corrections.consolidate_star(spark, shop, lake.root)
        assert to_sorted_tuples(summary.drop("trans_qty", "total_sales")) == [
            ("location", 2, "a", "7", 2, 3, 2),
            ("product", 3, "MINT", "0111", 3, 3, 2),
            ("product", 4, None, None, 1, 0, 0),
        ]
    assert to_sorted_tuples(lake.read(tables.MERGED_PRODUCTS))[0][:5] == (
        3,
        "0111",
        "MINT",
        7,
        " Cool ",
    )
    assert to_sorted_tuples(lake.read(tables.MERGED_LOCATIONS))[0][:6] == (
        2,
        1,
        "a",
        "7",
        "1 Elm St",
        5,
    )
    id_mapping = to_sorted_tuples(
        lake.read(tables.SURVIVOR_IDS).filter("kind = 'product'"), "old_id", "kept_id"
    )
    assert id_mapping == [(1, 3), (2, 3), (3, 3), (4, 4)]
    facts = to_sorted_tuples(lake.read(tables.MERGED_FACTS), "loc_id", "prod_id")
    assert facts == [(2, 3)] * 3 + [(9, None), (None, 0)]


def stage_files(data_dir, sales_by_file: dict[int, list[float]]) -> None:
    """Stage sales for a market with two location rows, so each sale fans out to two facts."""
    add_rows(data_dir, schemas.DIM_LOCATION, [(1, 2, "North"), (2, 2, "North")])
    sale = {"vendor": "alpha", "week_ending": WEEK_ENDING, "store_name": "North"}
    for file_id, amounts in sales_by_file.items():
        rows = [{**sale, "file_id": file_id, "sales": amount} for amount in amounts]
        add_rows(data_dir, schemas.STAGED_ROWS, rows)


def count_rows_by_file(lake: Lake) -> list[dict]:
    return [
        dict(to_sorted_tuples(lake.read(t).groupBy("file_id").count()))
        for t in LOADED_TABLES
    ]


def test_withdraws_arbitrary_files_without_rewriting_other_batches(
    spark, shop, tmp_path
):
    stage_files(shop, {1: [1], 2: [2], 3: [3]})
    lake = Lake(spark, tmp_path / "out")
    corrections.withdraw_repeated_loads(spark, shop, lake.root)
    with lake.batch("other") as batch:
        batch.append(tables.STAGING, make_df(spark, tables.STAGING, [(9, "alpha")]))
    for file_keys in (
        [(1, "alpha"), (1, "alpha"), (2, "bravo"), (None, None)],
        [(3, "alpha")],
    ):
        with lake.next_batch("by_hand") as batch:
            withdraw_files(batch, make_df(spark, tables.WITHDRAWN_FILES, file_keys))
    assert count_rows_by_file(lake) == [{2: 1, 9: 1}, {2: 2}, {2: 2}]
    revised_batches = [
        revision.batch_ids(tables.STAGING.folder)
        for revision in lake.revisions(tables.STAGING)
    ]
    assert revised_batches == [[INITIAL_BATCH], [INITIAL_BATCH]]


def test_batches_with_withdrawn_facts_are_not_rescanned(
    spark, shop, tmp_path, monkeypatch
):
    stage_files(shop, {1: [1], 2: [2]})
    lake = Lake(spark, tmp_path / "out")
    corrections.withdraw_repeated_loads(spark, shop, lake.root)
    files_df = make_df(spark, tables.WITHDRAWN_FILES, [(2, "alpha")])
    collected_plans = []
    original_collect = type(files_df).collect

    def spy_collect(df):
        collected_plans.append(explain(df))
        return original_collect(df)

    with monkeypatch.context() as patch, lake.next_batch("by_hand") as batch:
        patch.setattr(type(files_df), "collect", spy_collect)
        withdraw_files(batch, files_df)
    assert collected_plans == []
    assert count_rows_by_file(lake) == [{1: 1}, {1: 2}, {1: 2}]


def test_withdraws_rows_from_every_batch_containing_them(spark, tmp_path):
    lake = Lake(spark, tmp_path / "out")
    target = (2, "alpha")
    other = (1, "alpha")
    null_keys = [(None, "alpha"), (2, None)]
    batches_by_table = {
        tables.STAGING: {
            "a": [other, *null_keys],
            "b": [target, target],
            "c": [target],
        },
        tables.AUDIT: {"a": [target, target, *null_keys], "b": [other], "c": [target]},
        tables.LOADED_FACTS: {
            "a": [target, target, *null_keys],
            "b": [other],
            "d": [target],
        },
    }
    for table, batches in batches_by_table.items():
        for batch_id, files in batches.items():
            rows = [dict(zip(schemas.FILE_KEY, file)) for file in files]
            with lake.batch(batch_id) as batch:
                batch.append(table, make_df(spark, table, rows))
    for file_keys in ([target, target, *null_keys], [(7, "alpha")], []):
        with lake.next_batch("by_hand") as batch:
            withdraw_files(batch, make_df(spark, tables.WITHDRAWN_FILES, file_keys))
    assert count_rows_by_file(lake) == [{1: 1, 2: 1, None: 1}] * 3
    assert (
        to_sorted_tuples(lake.read(tables.WITHDRAWN_FACTS), *schemas.FILE_KEY)
        == [target] * 3
    )
    revised_batches = [
        [revision.batch_ids(t.folder) for revision in lake.revisions(t)]
        for t in LOADED_TABLES
    ]
    assert revised_batches == [[["b", "c"]], [["a", "c"]], [["a", "d"]]]
