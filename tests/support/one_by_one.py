"""Pure-Python reference implementation of the feed pipeline, used to verify the Spark results.

It processes one message and one file at a time, shares no logic with the library, and parses
every format with a different approach.
"""

from __future__ import annotations

import email
import email.policy
import io
import json
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from email.header import decode_header, make_header
from functools import cached_property
from hashlib import sha256
from urllib.parse import unquote_plus
from xml.dom import minidom

from tests.support.builders import read_rows
from tillfeed import schemas

NOTIFIER_ADDRESS = "notify@panelith.example"
NULL_MARKERS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a #N/A #NA <NA> NULL null None NaN nan -NaN -nan".split(),
}
NULL_MARKERS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
STORE = ("store", "store_code", "address", "city", "county", "state", "postal_code")
WIDE_COLUMNS = (
    "trans_date store_code store_name city product product_upc sales eq_units".split()
)
DATE_FORMATS_BY_REGEX = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d{8}": "%Y%m%d",
    r"[A-Za-z]{3} \d\d?, \d{4}": "%b %d, %Y",
}
_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*)"|([^",\r\n][^,\r\n]*)?)(,|\r?\n|\Z)'
)


def describe_content(content: bytes | None) -> dict:
    if content is None:
        return {"content": None, "size_bytes": None, "sha256": None}
    return {
        "content": content,
        "size_bytes": len(content),
        "sha256": sha256(content).hexdigest(),
    }


def parse_csv_records(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8-sig")
    records = []
    fields = []
    position = 0
    while position < len(text) or fields:
        match = _CSV_FIELD_PATTERN.match(text, position)
        if not match:
            raise ValueError("unclosed quote")
        quoted, unquoted, separator = match.groups()
        position = match.end()
        if fields or match.group() != separator or separator == ",":
            fields.append(unquoted or (quoted or "").replace('""', '"'))
            if separator != ",":
                records.append(fields)
                fields = []
    return records


def read_workbook_cells(content: bytes) -> tuple[dict, bool]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            c.data for e in node.getElementsByTagName(tag) for c in e.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    date_format_ids = {str(format_id) for format_id in range(14, 23)}
    for custom_format in find_elements("styles.xml", "numFmt"):
        if "yy" in custom_format.getAttribute("formatCode"):
            date_format_ids.add(custom_format.getAttribute("numFmtId"))
    styles = [
        xf
        for xfs in find_elements("styles.xml", "cellXfs")
        for xf in xfs.getElementsByTagName("xf")
    ]
    cells = {}
    for cell in find_elements(targets.get(sheet_rel_id, "worksheets/sheet1.xml"), "c"):
        cell_ref, cell_type, style = (cell.getAttribute(name) for name in "rts")
        value = get_text(cell, "t" if cell_type == "inlineStr" else "v")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif (
            not cell_type
            and style
            and styles[int(style)].getAttribute("numFmtId") in date_format_ids
        ):
            value = str(
                datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86400))
            )
        cells[int(cell_ref[1:]) - 1, ord(cell_ref[0]) - 65] = value
    return cells, not relationships


def parse_date(
    text: str, patterns: tuple[str, ...] = tuple(DATE_FORMATS_BY_REGEX)
) -> datetime | None:
    for pattern in patterns:
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, DATE_FORMATS_BY_REGEX[pattern])
            except ValueError:
                return None
    return None


def feed_date(cell: str | None) -> datetime | None:
    text = (cell or "").strip()
    if re.fullmatch(r"\d{6}", text) and 1 <= int(text[4:]) <= 53:
        days = (datetime(int(text[:4]), 1, day) for day in range(1, 8))
        first_monday = next(day for day in days if day.weekday() == 0)
        return first_monday + timedelta(weeks=int(text[4:]) - 1, days=-2)
    return parse_date(re.sub(r"/(\d\d)$", r"/20\1", text))


def nearest_saturday(timestamp: datetime) -> date:
    candidates = (timestamp.date() + timedelta(days=offset) for offset in range(-3, 4))
    return next(day for day in candidates if day.weekday() == 5)


def number(text: str) -> float | None:
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) and math.isfinite(
        float(text)
    ):
        return float(text)
    return None


def key(text: str | None, strip_chars: str | None = None) -> str | None:
    return None if text is None else text.strip(strip_chars).upper()


def whole(barcode: str) -> str:
    if barcode.replace(".", "", 1).isdigit():
        return str(int(barcode.partition(".")[0] or 0))
    return barcode


class OneByOne:
    """Computes the expected output of the raw-file jobs from a directory of input tables."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.objects = sorted(
            self.table(schemas.STORED_OBJECTS), key=lambda o: o["object_id"]
        )
        sorted_rules = sorted(
            self.table(schemas.FEED_RULES), key=lambda r: (r["ordinal"], r["vendor"])
        )
        self.vendors = {
            row["vendor"]: parse_vendor_settings(row) for row in sorted_rules
        }

    def table(self, table: schemas.Table) -> list[dict]:
        return read_rows(self.data_dir, table)

    def under(self, prefix: str) -> list[dict]:
        return [obj for obj in self.objects if obj["object_key"].startswith(prefix)]

    @cached_property
    def messages(self) -> list[dict]:
        return [self._route({**obj, **_parse_mail(obj)}) for obj in self.under("mail/")]

    @cached_property
    def attachments(self) -> list[dict]:
        return [
            {**message, **part}
            for message in self.messages
            for part in message["parts"]
        ]

    def _route(self, message: dict) -> dict:
        sender = message["sender"].lower()
        subject = message["subject"].lower()
        search_texts = [
            sender,
            subject,
            message["reply_to"].lower(),
            message["body"].lower(),
        ]
        search_texts += [part["file_name"].lower() for part in message["parts"]]
        scores = {
            vendor: 3 * sum(entry.lower() in sender for entry in rules["from_email"])
            + sum(
                keyword in text
                for keyword in rules["keywords"]
                for text in search_texts
            )
            + any(entry in subject for entry in rules["subject_filter"])
            for vendor, rules in self.vendors.items()
        }
        result = {"vendor": None, "score": None, "report_name": None, "n_landed": 0}
        if not sender:
            status = "no_sender" if message["content"] else "empty_email"
        elif NOTIFIER_ADDRESS in sender:
            result["report_name"] = _extract_report_name(message["body"])
            status = "report_ready" if result["report_name"] else "report_name_missing"
        elif not any(scores.values()):
            status = "unknown_vendor"
        else:
            status = "processed"
            vendor = sorted(scores, key=lambda name: -scores[name])[0]
            filters = self.vendors[vendor]
            for part in message["parts"]:
                matches = [
                    entry in part["file_name"].lower()
                    for entry in filters["file_filter"]
                ]
                part["kept"] = any(
                    matches + [entry in subject for entry in filters["subject_filter"]]
                )
            n_landed = sum(part["kept"] for part in message["parts"])
            result.update(vendor=vendor, score=scores[vendor], n_landed=n_landed)
        return {**message, **result, "status": status, "scores": scores}

    @cached_property
    def runs(self) -> list[dict]:
        return list(
            {run["run_id"]: run for run in self.table(schemas.REPORT_RUNS)}.values()
        )

    def finished_runs(self, report_name: str) -> list[dict]:
        """Return a report's completed runs in ascending order of end time."""
        matching_runs = [
            run
            for run in self.runs
            if key(run["status"]) == "RUN COMPLETE"
            and report_name.lower() in (run["run_name"] or "").lower()
        ]
        return sorted(
            matching_runs,
            key=lambda run: (run["ended_at"] or datetime.min, run["run_id"]),
        )

    @cached_property
    def fetched(self) -> list[dict]:
        rows = []
        for message in self.messages:
            if message["report_name"]:
                runs, received_at = (
                    self.finished_runs(message["report_name"]),
                    message["modified_at"],
                )
                runs = [
                    r for r in runs if r["ended_at"] and r["ended_at"] <= received_at
                ]
                files = (
                    unpack_archive(runs[-1])
                    if runs
                    else [_make_member_row(None, 0, "no_run")]
                )
                rows += [{**message, **file} for file in files]
        return rows

    @cached_property
    def landed(self) -> list[dict]:
        """The parsed and validated files under ``pos-files/``."""
        files = []
        for obj in self.under("pos-files/"):
            segments = unquote_plus(obj["object_key"]).split("/")
            path_fields = {
                "vendor": segments[1] if segments[2:] else "unknown",
                "file_name": segments[-1],
            }
            files.append({**obj, **path_fields, **describe_content(obj["content"])})
        return self._judge(files)

    @cached_property
    def mailed(self) -> list[dict]:
        """The parsed and validated files landed from email attachments and report runs."""
        files = [part for part in self.attachments if part.get("kept")]
        for row in self.fetched:
            if row["status"] == "landed":
                files.append(
                    {**row, "vendor": "panelith", "position": row["member_no"]}
                )
        files.sort(key=lambda file: (file["object_id"], file["position"]))
        return self._judge([{**file, "object_id": i} for i, file in enumerate(files)])

    def _judge(self, files: list[dict]) -> list[dict]:
        seen = set()
        for file in files:
            rules = self.vendors.get(file["vendor"], parse_vendor_settings({}))
            file.update(rules=rules, **_read_grid(file))
            is_mapped = rules["configured"] and file["header"]
            file["lines"] = feed_lines(file, rules) if is_mapped else []
            dedup_key = file["vendor"], file["file_name"], file["sha256"]
            file["verdict"] = "duplicate" if dedup_key in seen else verdict(file, rules)
            seen.add(dedup_key)
            file["sales"] = (
                conform_lines(file["lines"], rules)
                if file["verdict"] == "accepted"
                else []
            )
        return files

    def canonical_rows(self, files: list[dict], *layouts: str) -> list[dict]:
        accepted = [
            f
            for f in files
            if f["verdict"] == "accepted" and f["rules"]["layout"] in layouts
        ]
        products = self.table(schemas.DIM_PRODUCT)
        max_prod_id = max(product["prod_id"] for product in products)
        catalog = [(p["prod_id"], (p["upc"] or "").strip()) for p in products]
        catalog += enumerate(
            self._new_barcodes(accepted) - {upc for _, upc in catalog}, max_prod_id + 1
        )
        index = defaultdict(list)
        for prod_id, upc in sorted(catalog):
            for tier, join_key in enumerate(
                [upc, upc[:-1][-12:], upc[-12:], upc[:-1], whole(upc)], 1
            ):
                index[tier, join_key].append(prod_id)
        rows = []
        for sale in (
            sale for file in self._with_free_weeks(accepted) for sale in file["sales"]
        ):
            upc = sale["product_upc"]
            join_keys = enumerate(
                [upc, upc, upc, whole(upc), whole(upc)] if upc else [], 1
            )
            tier, prod_ids = next(
                ((t, index[t, k]) for t, k in join_keys if index[t, k]), (None, [0])
            )
            for prod_id in prod_ids if tier == 1 else prod_ids[:1]:
                known_prod_id = -1 if prod_id > max_prod_id else prod_id
                rows.append(
                    dict(
                        sale,
                        prod_id=prod_id,
                        known_prod_id=known_prod_id,
                        match_tier=tier,
                    )
                )
        return rows

    def _new_barcodes(self, files: list[dict]) -> set[str]:
        own_brands = {"TORVELLE"} & {
            key(row["brand_name"]) for row in self.table(schemas.DIM_BRAND)
        }
        barcodes = set()
        for file in files:
            if file["rules"]["layout"] == "syndicated":
                brands = {
                    x["product_upc"].strip(): x["brand"]
                    for x in reversed(file["lines"])
                }
                barcodes |= {
                    upc
                    for upc, brand in brands.items()
                    if upc and key(brand) not in own_brands
                }
        return barcodes

    def _with_free_weeks(self, files: list[dict]) -> list[dict]:
        location_names = {
            x["loc_id"]: key(x["loc_name"], "")
            for x in self.table(schemas.DIM_LOCATION)
        }
        dates_by_chain = defaultdict(set)
        for fact in self.table(schemas.FACT_POS):
            dates_by_chain[location_names.get(fact["loc_id"])].add(fact["trans_date"])
        loaded_weeks = {
            (chain, day)
            for chain, days in dates_by_chain.items()
            for day in sorted(days)[-5:]
        }
        files_to_load = []
        for file in files:
            chain_key = key(file["rules"]["chain"], "") or (file["vendor"],)
            week_key = chain_key, file["sales"][0]["week_ending"]
            if file["rules"]["layout"] != "wide":
                files_to_load.append(file)
            elif week_key not in loaded_weeks:
                files_to_load.append(file)
                loaded_weeks.add(week_key)
        return files_to_load

    def _added_locations(self, files: list[dict]) -> list[dict]:
        cities = {row["city_id"]: row for row in self.table(schemas.DIM_CITY)}
        states = {
            row["state_id"]: row["state_name"] for row in self.table(schemas.DIM_STATE)
        }
        counties = {
            row["county_id"]: row["county_name"]
            for row in self.table(schemas.DIM_COUNTY)
        }
        existing_keys = []
        for row in self.table(schemas.DIM_LOCATION):
            city = cities.get(row["city_id"], {})
            values = [
                row["loc_name"],
                row["store_code"],
                row["address"],
                city.get("city_name"),
            ]
            values += [counties.get(row["county_id"]), states.get(row["state_id"])]
            existing_keys.append(
                [key(value or "") for value in [*values, city.get("postal_code")]]
            )
        codes_by_store = defaultdict(set)
        for file in (file for file in files if file["verdict"] == "accepted"):
            for line in file["lines"]:
                digits = re.sub(r"\D", "", line["postal_code"] or "")[:5]
                postal_code = digits if digits and key(line["city"]) else None
                line = {
                    **line,
                    "store": file["rules"]["chain"],
                    "postal_code": postal_code,
                }
                store_key = tuple(key(line[name]) for name in STORE)
                codes_by_store[store_key].add((line["store_code"] or "").strip())
        new_stores = defaultdict(set)
        for store_key, codes in codes_by_store.items():
            if any(store_key) and not any(
                all(a in (None, b) for a, b in zip(store_key, k)) for k in existing_keys
            ):
                new_stores[tuple(value or None for value in store_key)] |= codes
        return [
            {
                "loc_type": 1,
                "loc_name": s[0],
                "store_code": min(codes) or None,
                "address": s[2],
            }
            for s, codes in new_stores.items()
        ]

    def load_totals(self, files: list[dict]) -> list[dict]:
        locations_by_name = defaultdict(list)
        for location in self.table(schemas.DIM_LOCATION) + self._added_locations(files):
            locations_by_name[key(location["loc_name"], " ")].append(location)
        locations_by_name.pop(None, None)
        facts_by_week = defaultdict(list)
        for row in self.canonical_rows(files, "long", "wide", "syndicated"):
            store_code, chain, market, address = (
                (row[name] or "").strip(" ") or None
                for name in ("store_code", "store", "store_name", "address")
            )
            stores = [
                loc
                for loc in locations_by_name[key(chain, " ")]
                if store_code
                and (loc["loc_type"], loc["store_code"]) == (1, store_code)
                if address is None or key(address, " ") == key(loc["address"], " ")
            ]
            matches = {
                id(loc): loc for loc in stores + locations_by_name[key(market, " ")]
            }.values()
            facts_by_week[row["vendor"], row["week_ending"]] += [
                (row, loc) for loc in matches or [None]
            ]
        return [
            {
                "vendor": vendor,
                "week_ending": week,
                "n_files": len({row["object_id"] for row, _ in facts}),
                "n_rows": len(facts),
                "n_unlocated": sum(loc is None for _, loc in facts),
                "n_new_location": sum("loc_id" not in loc for _, loc in facts if loc),
                "n_unknown_product": sum(row["prod_id"] == 0 for row, _ in facts),
                "trans_qty": total([row["eq_units"] for row, _ in facts], "0.01"),
                "total_sales": total([row["sales"] for row, _ in facts], "0.0001"),
            }
            for (vendor, week), facts in facts_by_week.items()
        ]

    def staged_records(self) -> list[dict]:
        date_patterns = tuple(DATE_FORMATS_BY_REGEX)
        parsers = {
            "trans_date": lambda text: parse_date(text, date_patterns[:2]),
            "week_ending": lambda text: (day := parse_date(text, date_patterns[:1]))
            and day.date(),
            "prod_id": lambda text: (
                int(text) if re.fullmatch(r"[+-]?\d{1,18}", text) else None
            ),
            "eq_units": number,
            "sales": number,
        }
        rows = []
        for obj in self.under("pos_transformed/"):
            try:
                records = (
                    parse_csv_records(obj["content"])
                    if obj["object_key"][-4:] == ".csv"
                    else []
                )
            except ValueError:
                continue
            vendor = unquote_plus(obj["object_key"]).split("/")[1]
            for row_idx, record in enumerate(records[1:]):
                fields = {}
                for name, field in zip(records[0], record + [""] * len(records[0])):
                    fields.setdefault(name.strip(" ").lower(), field.strip(" "))
                row = {
                    "object_id": obj["object_id"],
                    "row_idx": row_idx,
                    "vendor": vendor,
                }
                for name in schemas.SALE_COLUMNS:
                    row[name] = (
                        parsers.get(name, str)(fields[name])
                        if fields.get(name)
                        else None
                    )
                rows.append(row)
        return rows


def unpack_archive(run: dict) -> list[dict]:
    name, content = run["file_name"], run["content"]
    if name is None or content is None:
        return [_make_member_row(run["run_id"], 0, "no_file")]
    files = [(name, content)]
    if name.lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            files = [
                (i.filename.split("/")[-1], archive.read(i)) for i in archive.infolist()
            ]
        except zipfile.BadZipFile:
            return [_make_member_row(run["run_id"], 0, "bad_archive")]
    files = [file for file in files if file[0]]
    members = [
        _make_member_row(run["run_id"], i, "landed", *file)
        for i, file in enumerate(files)
    ]
    return members or [_make_member_row(run["run_id"], 0, "empty_archive")]


def _make_member_row(run_id, member_no, status, file_name=None, content=None) -> dict:
    row = {
        "run_id": run_id,
        "member_no": member_no,
        "status": status,
        "file_name": file_name,
    }
    return {**row, **describe_content(content)}


def parse_vendor_settings(row: dict) -> dict:
    def parse_json(text: str | None) -> dict:
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return {}

    rules = defaultdict(list, parse_json(row.get("rules_json")))
    defaults = rules.get("missing", {})
    columns = parse_json(row.get("columns_json"))
    rules.update(
        layout=row.get("layout"),
        columns=columns,
        configured=bool(columns) and row["layout"] in ("long", "wide", "syndicated"),
        chain=defaults.get("Store", [None])[0],
        price=max(float(defaults.get("EQ Units", [0])[0]), 0),
    )
    return rules


def _parse_mail(obj: dict) -> dict:
    message = email.message_from_bytes(obj["content"], policy=email.policy.default)
    raw_headers = {
        name.lower(): value for name, value in reversed(list(message.raw_items()))
    }
    sender, reply_to, subject = (
        str(
            make_header(decode_header(re.sub(r"\r?\n", "", raw_headers.get(name, ""))))
        ).strip()
        for name in ("from", "reply-to", "subject")
    )
    body = message.get_body(("plain", "html"))
    files = [
        (part.get_filename(), part.get_payload(decode=True)) for part in message.walk()
    ]
    parts = [
        {"position": position, "file_name": name, **describe_content(content)}
        for position, (name, content) in enumerate(filter(all, files))
    ]
    return {
        "message_id": obj["object_key"].split("/")[-1],
        "sender": sender,
        "reply_to": reply_to,
        "subject": subject,
        "body": (
            "" if body is None else body.get_content().replace("\r\n", "\n").strip()
        ),
        "parts": parts,
        "n_attachments": len(parts),
    }


def _extract_report_name(body: str) -> str | None:
    ready_suffix = " is now available"
    for prefix, suffix in (
        ("run ", ready_suffix),
        ("data on demand run ", " is"),
        ("your ", ready_suffix),
    ):
        for line in body.split("\n"):
            start = line.lower().find(prefix) + len(prefix)
            end = line.lower().find(suffix, start + 1)
            if start >= len(prefix) and end > 0:
                return line[start:end].strip() or None
    return None


def _read_grid(file: dict) -> dict:
    extension = (
        file["file_name"].lower().rpartition(".")[2] if "." in file["file_name"] else ""
    )
    # All XLS files in the object store are stubs, so treat them as unreadable.
    cells = {}
    repaired = False
    readable = extension != "xls"
    try:
        if extension == "csv":
            records = enumerate(parse_csv_records(file["content"]))
            cells = {
                (r, c): cell for r, record in records for c, cell in enumerate(record)
            }
        elif extension == "xlsx":
            cells, repaired = read_workbook_cells(file["content"])
    except (ValueError, zipfile.BadZipFile):
        readable = False
    grid = defaultdict(dict)
    for (row, column), cell in sorted(cells.items()):
        if cell not in NULL_MARKERS:
            grid[row][column] = cell
    first_cells = [(row, next(iter(grid[row].values()))) for row in grid if row < 50]
    matching_pairs = sorted(
        (later, earlier)
        for later, a in first_cells
        for earlier, b in first_cells
        if a == b
    )
    data_start_idx = next(
        (earlier for later, earlier in matching_pairs if earlier < later), 0
    )
    header_idx = data_start_idx - 1 if data_start_idx else None
    return {
        "kind": extension,
        "readable": readable,
        "repaired": repaired,
        "grid": dict(grid),
        "header_idx": header_idx,
        "header": {
            column: cell.strip() for column, cell in grid.get(header_idx, {}).items()
        },
    }


def feed_lines(file: dict, rules: dict) -> list[dict]:
    header = file["header"]
    columns = rules["columns"]
    lines = []
    for row_idx, cells in file["grid"].items():
        if row_idx <= file["header_idx"]:
            continue
        line = {
            "object_id": file["object_id"],
            "vendor": file["vendor"],
            "row_idx": row_idx,
        }
        line.update(dict.fromkeys(schemas.LINE_COLUMNS))
        if rules["layout"] == "wide":
            value_headers = {
                column: name for column, name in header.items() if column > 1 and name
            }
            upc_idx = next(
                (column for column, name in value_headers.items() if name == "UPC"),
                None,
            )
            store_code, _, store_name = map(str.strip, cells.get(0, "").partition("-"))
            for column in value_headers.keys() - {upc_idx} if upc_idx else ():
                values = {
                    "Store_Code": store_code,
                    "Store_Name": store_name,
                    "Week Label": value_headers[column],
                }
                for name, source_idx in {
                    "Item": 1,
                    "UPC": upc_idx,
                    "Sale": column,
                }.items():
                    values[name] = cells.get(source_idx, "")
                mapped = {name: values.get(columns.get(name)) for name in WIDE_COLUMNS}
                lines.append({**line, **mapped, "col_idx": column})
        else:
            values = {
                name: cells.get(column, "") for column, name in reversed(header.items())
            }
            first_value = next(
                (values[name] for name in columns.values() if name in values), ""
            ).lower()
            column_mapping = {
                **columns,
                "brand": "Brand",
                "flavor": "Flavor",
                "strength": "Strength",
            }
            if (
                first_value.strip()
                and "total" not in first_value
                and "grand" not in first_value
            ):
                lines.append(
                    {
                        **line,
                        **{
                            name: values.get(source)
                            for name, source in column_mapping.items()
                        },
                    }
                )
    return lines


def verdict(file: dict, rules: dict, date_parser=feed_date) -> str:
    lines = file["lines"]
    is_wide = rules["layout"] == "wide"
    required_columns = ["trans_date", "product_upc"] + ["sales"] * bool(rules["price"])
    dates = [line["trans_date"] for line in lines if key(line["trans_date"])]
    # If a wide file has no data rows, unpivot a placeholder row to find which columns it provides.
    placeholder_file = {**file, "header_idx": 0, "grid": {1: {}}}
    sample = lines or (is_wide and feed_lines(placeholder_file, rules))
    rejection_checks = {
        "unconfigured": not rules["configured"],
        "unsupported_format": file["kind"] not in ("csv", "xlsx", "xls"),
        "unreadable": not file["readable"],
        "no_header": file["header_idx"] is None,
        "no_mapped_column": not is_wide
        and not {*rules["columns"].values()} & {*file["header"].values()},
        "empty_after_clean": not is_wide and not lines,
        "missing_column": not sample
        or any(sample[0][name] is None for name in required_columns),
        "bad_date": not dates or not all(map(date_parser, dates)),
        "bad_sales": rules["price"]
        and any(number(key(x["sales"] or "")) is None for x in lines),
    }
    return next(
        (reason for reason, failed in rejection_checks.items() if failed), "accepted"
    )


def conform_lines(lines: list[dict], rules: dict, date_parser=feed_date) -> list[dict]:
    sales = []
    for line in lines:
        sale = {name: value if value != "" else None for name, value in line.items()}
        for name in ("sales", "eq_units"):
            sale[name] = (
                None if line[name] is None else number(line[name].strip()) or 0.0
            )
        if rules["price"]:
            sale["eq_units"] = float(round(sale["sales"] / rules["price"]))
        postal_code = key(line["postal_code"])
        sale["postal_code"] = (
            re.sub(r"\D", "", postal_code)[:5] if postal_code else None
        )
        sale["product_upc"] = line["product_upc"].strip() or None
        sales.append(
            {
                **sale,
                "store": rules["chain"],
                "trans_date": date_parser(line["trans_date"]),
            }
        )
    latest_date = max(sale["trans_date"] for sale in sales if sale["trans_date"])
    return [
        {**sale, "week_ending": nearest_saturday(latest_date)}
        for sale in sales
        if rules["layout"] != "wide" or sale["trans_date"] == latest_date
    ]


def total(values: list[float | None], quantum: str) -> Decimal | None:
    decimals = [Decimal(repr(value)) for value in values if value is not None]
    return (
        sum(value.quantize(Decimal(quantum), ROUND_HALF_UP) for value in decimals)
        if decimals
        else None
    )
