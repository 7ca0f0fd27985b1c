"""Generate a small version of every input table, filled with edge-case values.

All data is synthetic, including the corrupted files and emails. Values are sampled from short
lists so that ties, duplicates and near matches are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.builders import (
    add_rows,
    csv_bytes,
    mail_bytes,
    make_vendor_rule,
    workbook_bytes,
    zip_bytes,
)
from tests.support.legacy_workbook import build_xls_workbook, encode_text_cells
from tillfeed import schemas

LONG_COLUMN_MAP = {
    "trans_date": "Day",
    "store_code": "Shop",
    "address": "Street",
    "city": "Town",
    "county": "County",
    "state": "State",
    "postal_code": "ZIP",
    "product_upc": "Code",
    "product": "Artículo",
    "sales": "Takings",
}
WIDE_COLUMN_MAP = {
    "trans_date": "Week Label",
    "store_code": "Store_Code",
    "city": "Store_Name",
    "product": "Item",
    "eq_units": "Sale",
    "product_upc": "UPC",
}
PANEL_COLUMN_MAP = {
    "store_name": "Market",
    "trans_date": "Date",
    "product_upc": "UPC",
    "product": "Description",
    "sales": "Value",
    "eq_units": "Volume",
}
VENDOR_RULE_ROWS = [
    make_vendor_rule(
        "alpha",
        0,
        "long",
        LONG_COLUMN_MAP,
        keywords=["alpha", "alpha", "AMART"],
        from_email=["Feed@Alpha.example"],
        file_filter=["pos"],
        missing={"Store": ["Alpha Mart", "unused"], "EQ Units": ["2"]},
    ),
    make_vendor_rule(
        "bravo",
        1,
        "wide",
        WIDE_COLUMN_MAP,
        keywords=["bravo"],
        subject_filter=["weekly report"],
        missing={"Store": ["Bravo's"], "EQ Units": ["-1"]},
    ),
    make_vendor_rule(
        "panelith",
        1,
        "syndicated",
        PANEL_COLUMN_MAP,
        keywords=["panel"],
        file_filter=["pos"],
        odd=[1],
    ),
    make_vendor_rule(
        "delta",
        3,
        "wide",
        WIDE_COLUMN_MAP,
        keywords=["delta"],
        missing={"Store": ["BRAVO'S"]},
    ),
    make_vendor_rule(
        "echo",
        4,
        "wide",
        {**WIDE_COLUMN_MAP, "store_name": "Store_Name"},
        file_filter=[],
    ),
    make_vendor_rule(
        "golf",
        5,
        "long",
        {"notes": "Shop", **LONG_COLUMN_MAP},
        missing={"Store": [" Golf "]},
    ),
    make_vendor_rule("hotel", 6, None, None, keywords=["hotel"], file_filter=["pos"]),
    (
        "india",
        7,
        "long",
        '{"keywords": ["india"], "file_filter": [',
        "{'trans_date': 'Day'}",
    ),
]
VENDORS = [
    "alpha",
    "alpha",
    "bravo",
    "bravo",
    "panelith",
    "delta",
    "echo",
    "golf",
    "stranger",
]

BLANKS = [None, "", " ", "\t\xa0"]
CHAINS = ["Alpha Mart", "ALPHA MART", " alpha mart ", "Bravo's", "BRAVO'S\t", "Golf"]
MARKETS = ["North Metro", " NORTH METRO", "Élan Region", "Oakby"]
STORE_CODES = ["7", "07", "7 ", "k2", "K2", "31"]
STREETS = ["1 Main St", " 1 MAIN ST", '2 "Oak", Rd', "3 Elm\nUnit 4"]
TOWNS = ["Oakby", "OAKBY ", "oakby\t", "Piñaville", "Grand-Lees", "Newton"]
COUNTIES = ["Marl", " MARL", "Tarn", "Fresh County"]
STATES = ["Vale", "vale ", "Ness", "New State"]
ZIP_CODES = ["01234", " 01234", "01234-5678", "1234.0", "99999", "none"]
BARCODES = [
    "850000000017",
    "00850000000024",
    "0850000000031",
    "5",
    "55",
    "0",
    "X9",
    "x9",
    "1.2.3",
]
BARCODE_VARIANTS = [
    *BARCODES,
    " 850000000017\t",
    "085000000002",
    "850000000024",
    "85000000001.0",
    "850000000031.0",
    "0.0",
    ".5",
    "5.",
    ".",
    "777000000001",
    "777000000002",
    "90071992547409931234",
]
PRODUCT_WORDS = "Torvelle|kesk|Mint|MINT,|crème|6mg|20CT|5 pk|3 PACKS|ice|x2".split("|")
BRANDS = ["TORVELLE", " torvelle", "Kesk", "KESK\t", "Unheard"]
STRENGTHS = ["6mg", " 12 MG", "1.5mg", "Strong", "3 MILLIGRAM"]
DATES = [
    "2026-01-06",
    "2026-01-07 ",
    "2026-01-07T02:30:00",
    "2025-03-09 02:30:00",
    "1/3/2026",
    "12/27/25",
    "20251220",
    "dEc 13, 2025",
    "202601",
    "202553",
    "202548",
]
INVALID_DATES = [
    "2026-02-30",
    "202654",
    "202600",
    "3.1.2026",
    "2026-1-6",
    "Sept 1, 2025",
    "13/1/26",
]
NUMBERS = ["5", "7", " 3.50 ", "-1", "1e2", "+.5", "6.", "0"]
INVALID_NUMBERS = ["$5", "1,234", "1d", "NaN", "1e999", "", "."]
DOUBLES = [
    1.005,
    2.5,
    3.0,
    12.34565,
    -4.0,
    0.0,
    1e-7,
    1e15,
    1e300,
    math.nan,
    math.inf,
    None,
]
REPORT_NAMES = ["Weekly Cut", "weekly cut (5%)", "Región", "x", "Never Run"]
BASE_WEEK_ENDING = date(2025, 12, 27)
BASE_TIMESTAMP = datetime(2026, 1, 5, 12)


class _RandomDataGenerator(random.Random):
    def one(self, values: list, blank_probability: float = 0.15):
        return self.choice(BLANKS if self.random() < blank_probability else values)

    def cell(self, values: list) -> str:
        return self.one(values, 0.08) or ""

    def id(self, max_id: int) -> int | None:
        return self.choice([None, *range(max_id + 2), 1, 1])

    def name(self) -> str | None:
        if self.random() < 0.25:
            return " ".join(f"w{i}" for i in range(14) if self.random() < 0.85)
        return self.one(
            [" ".join(self.sample(PRODUCT_WORDS, self.randint(1, 7))), "--"], 0.1
        )

    def moment(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 1]))
        return (
            BASE_TIMESTAMP
            + timedelta(days=self.choice([0, 1, 14, 28, 43, 90]))
            + jitter
        )


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = _RandomDataGenerator(seed)
    tables = {
        schemas.FEED_RULES: VENDOR_RULE_ROWS,
        **_make_dimensions(rng),
        schemas.FEED_LINES: _make_feed_lines(rng),
        schemas.STAGED_ROWS: _make_staged_rows(rng),
        schemas.FACT_POS: _facts(rng),
        schemas.STORED_OBJECTS: _make_objects(rng),
        schemas.REPORT_RUNS: _runs(rng),
        schemas.LEGACY_OBJECTS: _make_xls_objects(),
    }
    for table, rows in tables.items():
        add_rows(data_dir, table, rows)


def _make_xls_objects() -> list[tuple]:
    xls = build_xls_workbook(
        encode_text_cells([["Title"], [], ["NA", " 007 ", "", "Zürich 😀"]] * 40)
    )
    contents = {"empty.xls": b"", "a.XLS": xls, "a.xls.bak": xls, "cut.xls": xls[:3000]}
    return [
        (n, f"pos-files/alpha/{name}", BASE_TIMESTAMP, contents[name])
        for n, name in enumerate(contents)
    ]


def _make_dimensions(rng: _RandomDataGenerator) -> dict:
    def make_location(loc_id: int) -> tuple:
        is_store = rng.random() < 0.7
        location_type = rng.choice([1 if is_store else 2] * 5 + [None, 3])
        name = rng.one(CHAINS if is_store else MARKETS, 0.05)
        return (
            loc_id,
            location_type,
            name,
            rng.one(STORE_CODES),
            rng.one(STREETS),
            *map(rng.id, (9, 4, 4)),
        )

    def make_product(prod_id: int) -> tuple:
        barcode = rng.one([*BARCODES, *(f"44{prod_id:010d}",) * 12])
        attributes = (
            rng.one(["Mint", "MINT "]),
            rng.one(STRENGTHS),
            rng.one(["1 Pack", "5 Pack"]),
        )
        return prod_id, barcode, rng.name(), rng.id(5), *attributes

    return {
        schemas.DIM_STATE: list(enumerate([*STATES[:3], None], 1)),
        schemas.DIM_COUNTY: list(enumerate([*COUNTIES[:3], ""], 1)),
        schemas.DIM_BRAND: list(enumerate([*BRANDS[:4], None], 1)),
        schemas.DIM_CITY: [
            (i, rng.one(TOWNS[:5]), rng.one(ZIP_CODES)) for i in range(1, 10)
        ],
        schemas.DIM_LOCATION: [make_location(i) for i in range(-1, 31)],
        schemas.DIM_PRODUCT: [make_product(i) for i in range(1, 61)],
    }


def _make_line_value_pools(
    rng: _RandomDataGenerator, include_invalid_date: bool
) -> dict[str, list]:
    return {
        "trans_date": rng.sample(DATES, 2)
        + (rng.sample(INVALID_DATES, 1) if include_invalid_date else []),
        "store_code": STORE_CODES,
        "store_name": MARKETS,
        "address": STREETS,
        "city": TOWNS,
        "county": COUNTIES,
        "state": STATES,
        "postal_code": ZIP_CODES,
        "product": [rng.name() for _ in range(4)],
        "product_upc": BARCODE_VARIANTS,
        "sales": NUMBERS + (INVALID_NUMBERS if rng.random() < 0.3 else []),
        "eq_units": NUMBERS + INVALID_NUMBERS,
        "brand": BRANDS,
        "flavor": ["COOL MINT", " élan"],
        "strength": STRENGTHS,
    }


def _make_feed_lines(rng: _RandomDataGenerator) -> list[dict]:
    lines = []
    for i in range(70):
        pools = _make_line_value_pools(rng, rng.random() < 0.2)
        columns = [name for name in pools if rng.random() < 0.85]
        file_metadata = {"file_id": i - i % 9 // 8, "vendor": rng.choice(VENDORS)}
        for _ in range(rng.randint(1, 9)):
            cells = {name: rng.one(pools[name], 0.06) for name in columns}
            lines.append(
                {
                    **file_metadata,
                    **cells,
                    "line_no": 999 - len(lines),
                    "landed_at": BASE_TIMESTAMP,
                }
            )
    return lines


def _make_staged_rows(rng: _RandomDataGenerator) -> list[dict]:
    pools = {
        "store_code": STORE_CODES,
        "store": CHAINS,
        "store_name": MARKETS + [None] * 6,
        "address": STREETS + [None] * 3,
        "city": TOWNS,
        "county": COUNTIES + [None] * 3,
        "state": STATES + [None] * 3,
        "postal_code": ZIP_CODES + [None] * 3,
        "product_upc": BARCODE_VARIANTS,
    }
    csv_edge_cases = [
        '"',
        '""',
        "a\rb",
        "a\r\nb",
        "#1",
        "\\",
        'x\\"y',
        "null",
        "\n",
        "NA",
        "end\r",
        "\0",
    ]
    rows = []
    for file_id in range(30):
        vendor, week_ending = rng.choice(VENDORS), BASE_WEEK_ENDING - timedelta(
            weeks=rng.randint(0, 3)
        )
        file_rows = [
            {
                **{name: rng.one(values) for name, values in pools.items()},
                "file_id": file_id,
                "vendor": rng.choice([vendor] * 9 + ["golf"]),
                "loaded_at": rng.moment(),
                "trans_date": rng.choice(
                    [None, rng.moment(), datetime(2025, 3, 9, 2, 30)]
                ),
                "week_ending": rng.choice(
                    [None, week_ending, week_ending, week_ending]
                ),
                "product": rng.choice(
                    [rng.name(), rng.name(), rng.choice(csv_edge_cases)]
                ),
                "prod_id": rng.choice([None, 0, 0, 1, 2, 3, 999]),
                "eq_units": rng.choice(DOUBLES),
                "sales": rng.choice(DOUBLES),
            }
            for _ in range(rng.randint(1, 20))
        ]
        rows += file_rows + file_rows[:1]
        if file_id % 4 == 0:
            duplicates = rng.choice([file_rows[:1], file_rows[-1:]])
            rows += [
                {**row, "file_id": file_id + 100, "loaded_at": BASE_TIMESTAMP}
                for row in duplicates + file_rows
            ]
    return rows


def _facts(rng: _RandomDataGenerator) -> list[tuple]:
    facts = []
    for _ in range(90):
        loc_id = rng.id(30)
        prod_id = rng.id(12)
        week_offset = rng.choice([0, 0, 3, 40])
        for weeks_ago in [
            *range(week_offset, week_offset + 12),
            *range(week_offset + 51, week_offset + 55),
        ]:
            day = BASE_WEEK_ENDING - timedelta(
                weeks=weeks_ago, days=rng.choice([0] * 12 + [3, 4])
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                units = rng.choice([None, -2, 0, 2, 2, 2, 2, 3, 10, 40])
                price = Decimal(rng.choice(["1", "1", "0.9", "0.905", "0.904", "0"]))
                facts.append((loc_id, prod_id, day, units, units and units * price))
    return facts


def _make_feed_file(rng: _RandomDataGenerator, vendor: str) -> tuple[str, bytes]:
    pools = _make_line_value_pools(rng, rng.random() < 0.1)
    if vendor in ("bravo", "delta", "echo"):
        store_labels = [
            f"{rng.choice(STORE_CODES)} - {rng.choice(TOWNS)}",
            "Total",
            "31",
        ]
        columns = [
            ("UPC", store_labels),
            ("", pools["product"]),
            ("UPC", BARCODE_VARIANTS),
        ]
        columns += [(week, pools["eq_units"]) for week in [*pools["trans_date"], " "]]
    else:
        column_map = {
            **PANEL_COLUMN_MAP,
            "brand": "Brand",
            "flavor": "Flavor",
            "strength": "Strength",
        }
        column_map = column_map if vendor == "panelith" else LONG_COLUMN_MAP
        columns = [(header, pools[name]) for name, header in column_map.items()]
        columns.append((columns[-1][0], ["repeated header"]))
    columns = [column for column in columns if rng.random() < 0.95]
    data_rows = [
        [rng.cell(pool) for _, pool in columns] for _ in range(rng.randint(1, 5))
    ]
    data_rows[0][0] = columns[0][1][0] or "lead"
    rows = [
        *rng.choice([[], [["Weekly sales"]], [["Title"], [], ["", "Printed"]]]),
        *rng.choice(
            [[[f" {header}" for header, _ in columns]]] * 12
            + [[], [["Other", "Names"]]]
        ),
        *rng.choice([[]] * 12 + [[["", "NA"]], [["Grand Total"], ["Grand Total"]]]),
        *rng.choice(
            [[data_rows[0], *data_rows, ["Subtotal", "9"], data_rows[-1][:4]]] * 9
            + [[]]
        ),
    ]
    name = rng.choice(["pos", "POS año+1", "other"])
    csv_data = csv_bytes(rows, rng.choice(["\n", "\r\n"]))
    workbook = workbook_bytes(rows)
    valid_files = [
        (".csv", csv_data),
        (".CSV", b"\xef\xbb\xbf" + csv_data),
        (".xlsx", workbook),
    ]
    valid_files.append((".v2.XLSX", workbook_bytes(rows, with_links=False)))
    corrupt_files = [
        (".csv", csv_data + b'"open'),
        (".csv", csv_data + b"\xe9"),
        (".xlsx", workbook[:99]),
    ]
    suffix, content = rng.choice(
        valid_files * 8
        + corrupt_files
        + [(".csv", b""), (".txt", csv_data), ("", csv_data)]
    )
    return name + suffix, content


def _make_canonical_csv(rng: _RandomDataGenerator) -> bytes:
    pools = {
        "Trans_Date": DATES[:4] + INVALID_DATES,
        " week_ending": DATES[:4],
        "STORE": CHAINS + ["NA"],
        "store": ["repeated header"],
        "address": STREETS,
        "prod_id": ["12", "+3", "12.0", "9" * 20],
        "sales": NUMBERS + INVALID_NUMBERS + ["\t5"],
        "remark": ["ignored"],
    }
    header = rng.sample(list(pools), 6)
    data_rows = [
        [rng.cell(pools[name]) for name in header] + ["surplus"] for _ in range(6)
    ]
    rows = [
        [],
        header,
        *(row[: rng.randint(0, 7)] for row in data_rows[: rng.randint(0, 6)]),
    ]
    return csv_bytes(rows) + rng.choice([b""] * 8 + [b'"', b"\xff"])


def _make_email(rng: _RandomDataGenerator) -> bytes:
    if rng.random() < 0.3:
        template = rng.choice(
            [
                "RUN {} is now available",
                "Data on Demand run {} is done",
                "your {} is now available",
            ]
        )
        body = rng.choice(
            [template.format(rng.choice(REPORT_NAMES + [" "]))] * 5 + ["Nothing\nhere"]
        )
        return mail_bytes("Portal <Notify@Panelith.example>", "Ready", body)
    vendor = rng.choice(["alpha", "bravo", "panelith", "hotel", "stranger"])
    attachments = [_make_feed_file(rng, vendor) for _ in range(rng.randint(0, 2))]
    return mail_bytes(
        rng.choice([f"Équipe <feed@{vendor}.example>"] * 5 + [None, "x@other.example"]),
        rng.choice(["", "Weekly Report", "panel or BRAVO"]),
        rng.choice(["", "Hello", "amart delta"]),
        attachments
        + rng.choice(
            [[], attachments[:1], [("empty_pos.csv", b"")], [("alpha.png", b"PNG")]]
        ),
        rng.choice([None, None, None, "alpha@relay.example"]),
    )


def _make_objects(rng: _RandomDataGenerator) -> list[tuple]:
    objects = [
        ("mail/empty", b""),
        ("debug/shot.png", b"PNG"),
        ("loose", b""),
        ("Mail/x", b""),
    ]
    objects += [(f"mail/m{i % 50}", _make_email(rng)) for i in range(60)]
    for _ in range(90):
        vendor = rng.choice([*VENDORS, "panelith", "hotel", "india"])
        name, content = _make_feed_file(rng, vendor)
        name = name.replace("+", "%2B").replace(" ", "+").replace("ñ", "%C3%B1")
        prefixes = rng.sample(
            [f"{vendor}/", f"{vendor}/2026-01-05T08-00-00/"] * 9 + [""], 2
        )
        n_copies = rng.choice([1] * 5 + [2])
        objects += [
            (f"pos-files/{prefix}{name}", content) for prefix in prefixes[:n_copies]
        ]
    for _ in range(20):
        extension = rng.choice(["csv"] * 6 + ["csv.tmp", "CSV"])
        objects.append(
            (
                f"pos_transformed/caf%C3%A9+x/t/rows.{extension}",
                _make_canonical_csv(rng),
            )
        )
    rng.shuffle(objects)
    return [
        (i * 3 - 5, key, rng.moment(), content)
        for i, (key, content) in enumerate(objects)
    ]


def _runs(rng: _RandomDataGenerator) -> list[tuple]:
    runs = []
    for run_id in range(40):
        name, content = _make_feed_file(rng, "panelith")
        members = [("a/", b""), (f"a/{name}", content), (f"b/{name}", b"")]
        members.append(("in.zip", zip_bytes([])))
        downloads = [(name, content), ("run.ZIP", zip_bytes(members))] * 3
        downloads += [
            ("cut.zip", zip_bytes(members)[:-30]),
            ("none.zip", zip_bytes(members[:1])),
        ]
        runs.append(
            (
                run_id,
                rng.one([f"Copy of {rng.choice(REPORT_NAMES[:4]).upper()} v2"], 0.05),
                rng.choice(
                    ["Run Complete", " RUN COMPLETE\t", "run complete", "Running", None]
                ),
                rng.choice([None, *(rng.moment() for _ in range(5))]),
                *rng.choice([*downloads, (None, content), (name, None)]),
            )
        )
    return runs + runs[:5]
