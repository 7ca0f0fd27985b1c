"""License scanner tests. The notices here are synthetic test data and grant no license."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, generate_text, run_sql
from tillfeed.llm import queries, queries_sql
from tillfeed.llm.corpus import read_documents
from tillfeed.llm.license_signatures import SIGNATURES, Signature
from tillfeed.llm.licenses import SignatureMatch, LicenseScanner, scan_licenses

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "under the GNU Lesser General Public License as published by the Free\n * Software Foundation;"
    " version 2.1 of the License, or (at your option) any later version": "lgpl-2.1-or-later",
    "GNU Affero General Public License": "agpl",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "<https://creativecommons.org/licenses/by-nc-sa/4.0/>": "cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
    "// SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": "bsd-3-clause,gpl-2.0-or-later",
    "// SPDX-License-Identifier: Homemade": "unknown",
    "Copyright (c) 2019 Oakby Ltd. ALL RIGHTS\tRESERVED": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "This is not licensed under the GNU General Public License version 2.": "",
    "The tool is GPL-compatible, and the photo is not in the public domain.": "",
    "Sie kam mit dem Zug, and lost a driving license near the Apache trail.": "",
    "occ by, all rights reservedé": "",
}


@cache
def wordings(pattern: str) -> list[str]:
    """Generate example strings that fully match the regex pattern."""
    examples = []

    @settings(
        max_examples=12,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(pattern.replace("[^ ]+", "x"), fullmatch=True))
    def collect_examples(text):
        examples.append(text)

    collect_examples()
    return examples


def find_matches_without_prefilter(words: list[str]) -> list[SignatureMatch]:
    padded = f" {' '.join(words)} "
    return sorted(
        SignatureMatch(
            padded[: match.start()].count(" "),
            padded[: match.end()].count(" "),
            signature_index,
        )
        for signature_index, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", padded)
    )


def test_assigns_most_specific_license_labels(spark):
    rows = scan_licenses(documents(spark, list(enumerate(LICENSE_NOTICES)))).collect()
    assert {row.text: ",".join(row.licenses) for row in rows} == LICENSE_NOTICES
    assert all(0 < row.score <= 1 if row.licenses else row.score == 0 for row in rows)


def test_signature_examples_are_normalized_and_contain_a_keyword():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:
        for text in wordings(signature.pattern):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
            assert " ".join(words) == text and set(words) & set(
                signature.keywords
            ), signature


def test_keyword_prefilter_preserves_all_matches():
    rng = random.Random(0)
    scanner = LicenseScanner(SIGNATURES)
    for _ in range(200):
        texts = (rng.choice(wordings(s.pattern)) for s in rng.choices(SIGNATURES, k=5))
        words = [word for text in texts for word in text.split() if rng.random() < 0.95]
        matches = scanner.matches([word.encode() for word in words])
        assert sorted(matches) == find_matches_without_prefilter(words)


@pytest.mark.parametrize(
    ("rules", "standing"),
    [
        ([("b", 1), ("a b c", 1)], ["a b c"]),
        ([("a b", 1), ("b c", 1)], ["a b", "b c"]),
        ([("a b", 1), ("b c", 2)], ["b c"]),
        ([("a b c", 1), ("b", 2)], ["b"]),
        ([("a b", 1), ("a [b]", 1)], ["a b"]),
        ([("a", 1), ("a b", 2), ("b c", 3)], ["a", "b c"]),
    ],
)
def test_resolves_overlaps_by_priority_containment_and_order(rules, standing):
    signatures = [
        Signature(pattern, ("b",), pattern, priority, 1.0)
        for pattern, priority in rules
    ]
    _, detections = LicenseScanner(signatures).scan(b"A, b-c")
    assert len(detections) == len(rules)
    assert [
        label for _, label, *_, suppressed in detections if not suppressed
    ] == standing


def test_span_offsets_are_correct_at_end_of_long_text(spark):
    text = f"😀 {generate_text(1, 50_000)} (CC BY-SA\n4.0)"
    row = scan_licenses(documents(spark, [(1, text)])).first()
    spans = [
        (text[d.start : d.end], d.first_word, d.n_words, d.suppressed)
        for d in row.detections
    ]
    assert spans == [("CC BY", 50_001, 2, True), ("CC BY-SA", 50_001, 3, True)] + [
        ("CC BY-SA\n4.0", 50_001, 5, False)
    ]


def test_edge_case_rows_have_no_licenses(on_odd_rows):
    rows = on_odd_rows(scan_licenses, ["n_words", "detections", "licenses", "score"])
    assert [rows[doc_id].n_words for doc_id in (1, 2, 3, 8, 9)] == [0, 0, 0, 40_000, 1]
    assert all((row.licenses, row.score) == ([], 0) for row in rows.values())


def test_query_base_phrases_match_reference_sql(spark, corpus_dir, tmp_path):
    notices = [*LICENSE_NOTICES, "cc by cc by mail cc", None]
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    docs = docs.union(
        documents(spark, [(-n, text) for n, text in enumerate(notices, 1)])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.license_labels(spark, str(tmp_path)).collect()
    assert sorted(row[:6] for row in rows) == run_sql(
        queries_sql.BASE_LICENSE_PHRASES_SQL, docs
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"gpl,gpl-3.0", "agpl,gpl", "mit", "reserved", ""} <= {
        row.labels for row in rows
    }
