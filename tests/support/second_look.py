"""Pure-Python reference models for file diagnostics, recovery, profiling and backlog replay."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from itertools import count, groupby

from tests.support import one_by_one as plain
from tests.support.one_by_one import STORE, OneByOne, key
from tillfeed import schemas

EXTRA_DATE_FORMATS = (
    "%Y/%m/%d",
    "%d-%b-%Y",
    "%m-%d-%Y",
    "%m.%d.%Y",
    "%d-%m-%Y",
    "%d.%m.%Y",
)


class BarcodeIndex:
    """Mutable index for looking up product IDs by barcode."""

    def __init__(self, model: OneByOne):
        self.index = defaultdict(list)
        for product in sorted(
            model.table(schemas.DIM_PRODUCT), key=lambda row: row["prod_id"]
        ):
            self.add(product["prod_id"], (product["upc"] or "").strip())

    def add(self, prod_id: int, upc: str) -> None:
        for tier, variant in enumerate(
            [upc, upc[:-1][-12:], upc[-12:], upc[:-1], plain.whole(upc)], 1
        ):
            self.index[tier, variant].append(prod_id)

    def find(self, upc: str | None) -> list[int]:
        for tier, variant in enumerate(
            [upc, upc, upc, plain.whole(upc), plain.whole(upc)] if upc else [], 1
        ):
            if matches := self.index[tier, variant]:
                return matches if tier == 1 else matches[:1]
        return []


def expected_faults(model: OneByOne) -> list[dict]:
    rows = []
    for file in model.landed:
        if file["verdict"] in ("accepted", "duplicate", "unconfigured"):
            continue
        header = (
            None if file["header_idx"] is None else "|".join(file["header"].values())
        )
        for fault in set(_find_file_faults(file)) or [("", -1, -1, None)]:
            fault_fields = dict(zip(("field", "row_idx", "col_idx", "cell"), fault))
            rows.append({**file, **fault_fields, "header": header})
    return rows


def _find_file_faults(file: dict):
    rules = file["rules"]
    is_wide = file["rules"]["layout"] == "wide"
    column_indexes = {name: column for column, name in reversed(file["header"].items())}
    if is_wide:
        headers = [
            name for column, name in file["header"].items() if column > 1 and name
        ]
        is_present = {
            "Sale": True,
            "UPC": "UPC" in headers,
            "Week Label": len(headers) > ("UPC" in headers),
        }
        column_indexes = {name: None for name in is_present if is_present[name]}
    if file["verdict"] == "missing_column":
        required = ["trans_date", "product_upc"] + ["sales"] * bool(rules["price"])
        yield from (
            (name, -1, -1, None)
            for name in required
            if rules["columns"].get(name) not in column_indexes
        )
    for line in file["lines"]:
        if file["verdict"] == "bad_date":
            field = "trans_date"
            is_invalid = key(line["trans_date"])
            is_invalid = is_invalid and not plain.feed_date(line[field])
        else:
            field = "sales"
            is_invalid = (
                file["verdict"] == "bad_sales"
                and plain.number(key(line[field])) is None
            )
        if is_invalid:
            row = (
                file["header_idx"]
                if is_wide and field == "trans_date"
                else line["row_idx"]
            )
            column = (
                line["col_idx"] if is_wide else column_indexes[rules["columns"][field]]
            )
            yield field, row, column, file["grid"][row].get(column, "")


def _parse_any_date(cell: str) -> datetime | None:
    for date_format in EXTRA_DATE_FORMATS if re.search(r"\d{4}", cell) else ():
        try:
            return datetime.strptime(cell.strip(), date_format)
        except ValueError:
            continue
    return plain.feed_date(cell)


def recoveries(model: OneByOne) -> list[dict]:
    rows = []
    for original in model.landed:
        if original["verdict"] not in (
            "no_header",
            "no_mapped_column",
            "missing_column",
            "bad_date",
        ):
            continue
        rules, grid = original["rules"], original["grid"]
        upc_header = rules["columns"].get("product_upc")
        header_idx = next(
            (row for row in grid if upc_header in map(str.strip, grid[row].values())),
            None,
        )
        header = {
            column: cell.strip() for column, cell in grid.get(header_idx, {}).items()
        }
        file = {
            **original,
            "old_verdict": original["verdict"],
            "header_idx": header_idx,
            "header": header,
        }
        file["lines"] = plain.feed_lines(file, rules) if header else []
        file["verdict"] = plain.verdict(file, rules, _parse_any_date)
        is_accepted = file["verdict"] == "accepted"
        sales = (
            plain.conform_lines(file["lines"], rules, _parse_any_date)
            if is_accepted
            else []
        )
        file["line_qty"] = plain.total([sale["eq_units"] for sale in sales], "0.01")
        file["line_sales"] = plain.total([sale["sales"] for sale in sales], "0.0001")
        week = sales[0]["week_ending"] if sales else None
        rows.append({**file, "n_lines": len(sales), "week_ending": week})
    return rows


def expected_column_profiles(model: OneByOne) -> list[dict]:
    barcodes = BarcodeIndex(model)
    columns = defaultdict(list)
    cities = {key(city["city_name"]) for city in model.table(schemas.DIM_CITY)}
    for file in model.landed:
        if file["verdict"] != "duplicate" and file["header_idx"] is not None:
            data_rows = (
                cells for row, cells in file["grid"].items() if row > file["header_idx"]
            )
            for column, cell in (item for cells in data_rows for item in cells.items()):
                if cell.strip():
                    header = file["header"].get(column, "")
                    columns[file["vendor"], header].append(
                        (file["object_id"], cell.strip())
                    )
    return [
        {
            "vendor": vendor,
            "header": header,
            "n_files": len(dict(cells)),
            "n_values": len(cells),
            "n_distinct": len({value for _, value in cells}),
            "n_numbers": sum(plain.number(value) is not None for _, value in cells),
            "n_dates": sum(bool(plain.feed_date(value)) for _, value in cells),
            "n_barcodes": sum(bool(barcodes.find(value)) for _, value in cells),
            "n_cities": sum(value.upper() in cities for _, value in cells),
        }
        for (vendor, header), cells in columns.items()
    ]


def _measure_within_limit(value: float | None, limit: float) -> float | None:
    """Return the measure, or None if it would overflow the fact table's decimal type."""
    return value if value is not None and abs(value) < limit else None


class SequentialLoadModel:
    """Reference model that loads the files in ``feed_lines`` sequentially."""

    def __init__(self, model: OneByOne):
        self.model = model
        self.barcodes = BarcodeIndex(model)
        self.ids = count(10**15)
        city_rows = sorted(
            model.table(schemas.DIM_CITY), key=lambda row: row["city_id"]
        )
        cities = {
            x["city_id"]: (key(x["city_name"]), key(x["postal_code"]))
            for x in city_rows
        }
        self.cities = list(cities.values())
        states, counties = (
            dict(map(dict.values, model.table(table)))
            for table in (schemas.DIM_STATE, schemas.DIM_COUNTY)
        )
        self.known = []
        self.named = defaultdict(list)
        chains = {}
        for row in model.table(schemas.DIM_LOCATION):
            city, postal_code = cities.get(row["city_id"], (None, None))
            self._list(
                row,
                city,
                counties.get(row["county_id"]),
                states.get(row["state_id"]),
                postal_code,
            )
            chains[row["loc_id"]] = key(row["loc_name"], "")
        self.weeks = defaultdict(set)
        for fact in model.table(schemas.FACT_POS):
            self.weeks[chains.get(fact["loc_id"])].add(fact["trans_date"])
        self.house = {"TORVELLE"} & {
            key(x["brand_name"]) for x in model.table(schemas.DIM_BRAND)
        }

    def ledger(self) -> list[dict]:
        lines = self.model.table(schemas.FEED_LINES)
        lines.sort(key=lambda line: (line["file_id"], line["vendor"], line["line_no"]))
        files = groupby(
            lines, lambda line: {name: line[name] for name in schemas.FILE_KEY}
        )
        return [
            {**file_key, **self._take(list(file_lines))}
            for file_key, file_lines in files
        ]

    def _take(self, lines: list[dict]) -> dict:
        rules = self.model.vendors.get(
            lines[0]["vendor"], plain.parse_vendor_settings({})
        )
        dates = [line["trans_date"] for line in lines if key(line["trans_date"])]
        status, n_new_products, n_new_stores, facts = "loaded", 0, 0, []
        if not dates or not all(map(plain.feed_date, dates)):
            status = "bad_date"
        elif rules["price"] and any(
            plain.number(key(x["sales"] or "")) is None for x in lines
        ):
            status = "bad_sales"
        else:
            n_new_products = self._add_products(lines, rules)
            n_new_stores = self._add_stores(lines, rules)
            filled_lines = [
                {**line, "product_upc": line["product_upc"] or ""} for line in lines
            ]
            sales = plain.conform_lines(filled_lines, rules)
            recent_weeks = (
                sorted(self.weeks[key(rules["chain"], "")])[-5:]
                if rules["chain"]
                else []
            )
            if rules["layout"] == "wide" and sales[0]["week_ending"] in recent_weeks:
                status = "already_loaded"
            else:
                facts = [fact for sale in sales for fact in self._facts(sale)]
        return {
            "status": status,
            "n_new_products": n_new_products,
            "n_new_stores": n_new_stores,
            "n_rows": len(facts),
            "n_unlocated": sum(fact["place"] is None for fact in facts),
            "n_unknown_product": sum(fact["prod_id"] == 0 for fact in facts),
            "trans_qty": plain.total(
                [_measure_within_limit(fact["eq_units"], 1e16) for fact in facts],
                "0.01",
            ),
            "total_sales": plain.total(
                [_measure_within_limit(fact["sales"], 1e14) for fact in facts], "0.0001"
            ),
        }

    def _add_products(self, lines: list[dict], rules: dict) -> int:
        brand_by_upc = {}
        for line in lines if rules["layout"] == "syndicated" else ():
            brand_by_upc.setdefault(
                (line["product_upc"] or "").strip(), key(line["brand"])
            )
        competitor_upcs = (
            upc
            for upc, brand in brand_by_upc.items()
            if upc and brand not in self.house
        )
        new_upcs = [upc for upc in competitor_upcs if not self.barcodes.index[1, upc]]
        for upc in new_upcs:
            self.barcodes.add(next(self.ids), upc)
        return len(new_upcs)

    def _add_stores(self, lines: list[dict], rules: dict) -> int:
        stores = defaultdict(set)
        new_stores = defaultdict(set)
        for line in lines:
            digits = re.sub(r"[^0-9]", "", line["postal_code"] or "")[:5]
            postal_code = digits if digits and key(line["city"]) else None
            line = {**line, "store": rules["chain"], "postal_code": postal_code}
            stores[tuple(key(line[name]) for name in STORE)].add(
                (line["store_code"] or "").strip()
            )
        for store, store_codes in stores.items():
            matches = (
                all(a in (None, b) for a, b in zip(store, known))
                for known in self.known
            )
            if any(store) and not any(matches):
                new_stores[tuple(value or None for value in store)] |= store_codes
        for *_, city, _, _, postal_code in sorted(
            new_stores, key=lambda store: store[-1] is None
        ):
            if city and not any(
                city == name and postal_code in (None, code)
                for name, code in self.cities
            ):
                self.cities.append((city, postal_code))
        for (
            chain,
            _,
            address,
            city,
            county,
            state,
            postal_code,
        ), store_codes in new_stores.items():
            postal_code = postal_code or next(
                (code for name, code in self.cities if city and name == city), None
            )
            row = {
                "loc_type": 1,
                "loc_name": chain,
                "store_code": min(store_codes),
                "address": address,
            }
            self._list(row, city, county, state, postal_code)
        return len(new_stores)

    def _list(self, location: dict, *geo_values: str | None) -> None:
        location_values = (
            location[name] for name in ("loc_name", "store_code", "address")
        )
        self.known.append(
            [key(value or "") for value in (*location_values, *geo_values)]
        )
        if location["loc_name"] is not None:
            self.named[key(location["loc_name"], " ")].append(location)

    def _facts(self, sale: dict) -> list[dict]:
        fields = ("store_code", "store", "store_name", "address")
        store_code, chain, market, address = (
            (sale[name] or "").strip(" ") or None for name in fields
        )
        stores = [
            location
            for location in self.named[key(chain, " ")]
            if store_code
            and (location["loc_type"], location["store_code"]) == (1, store_code)
            if address is None or key(address, " ") == key(location["address"], " ")
        ]
        locations = {
            id(location): location for location in stores + self.named[key(market, " ")]
        }.values()
        for location in locations:
            self.weeks[key(location["loc_name"], "")].add(sale["week_ending"])
        prod_ids = self.barcodes.find(sale["product_upc"]) or [0]
        return [
            {**sale, "place": loc, "prod_id": prod_id}
            for loc in locations or [None]
            for prod_id in prod_ids
        ]
