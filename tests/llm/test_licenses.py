"""Tests for license scanning. The copyright holders and the custom license are fictional."""

import textwrap

from mealmill.llm import queries
from mealmill.llm.known_licenses import LICENSE_HEADERS, LICENSE_TEXTS
from mealmill.llm.licenses import built_in_licenses, read_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import index_by_key, sample_dir, read_sample_rows, values

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_license_matching_tolerates_only_cosmetic_changes(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    cases = [
        (f"MIT License\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n{mit}", "MIT"),
        (textwrap.indent(textwrap.fill(respelled.upper(), 21), " * "), "MIT"),
        (mit.replace(" ", "\n"), "MIT"),
        (
            f"© Nobody\nAll rights reserved.\n{bsd.replace('HOLDER', 'OWNER').replace('1. ', '(a) ')}",
            "BSD-3-Clause",
        ),
        (LICENSE_TEXTS["BSD-2-Clause"].replace("2. ", "- "), "BSD-2-Clause"),
        (mit.replace("free of charge", "for a charge"), None),
        (f"{mit}\nThe Software shall not be used for cooking.", None),
        (mit[:-20], None),
    ]
    scanned_df = scan_licenses(
        make_numbered_documents(spark, [text for text, _ in cases]),
        built_in_licenses(spark),
    )
    expected = [
        (i, license_id, [license_id] if license_id else [])
        for i, (_, license_id) in enumerate(cases)
    ]
    assert values(scanned_df, "doc_id", "license_id", "licenses") == expected


def test_detects_line_and_paragraph_notices_anywhere_in_document(spark):
    texts = [
        "filler\n" * 50_000 + "// SPDX-License-Identifier: MPL-2.0",
        f"Title\n\n{LICENSE_HEADERS['GPL-3.0-or-later']}\n\nreleased under the mit licence",
        "It is not true that this is released under the MIT License.",
    ]
    scanned_df = scan_licenses(
        make_numbered_documents(spark, texts), built_in_licenses(spark)
    )
    assert values(scanned_df, "doc_id", "license_id", "licenses") == [
        (0, None, ["MPL-2.0"]),
        (1, None, ["GPL-3.0-or-later", "MIT"]),
        (2, None, []),
    ]


def test_detects_all_sample_notices_without_false_positives(spark):
    expected = [
        (
            row["doc_id"],
            sorted(
                {NOTICES[line] for line in row["text"].split("\n") if line in NOTICES}
            ),
        )
        for row in read_sample_rows("sf0.01", "documents")
    ]
    assert values(
        queries.license_scan(spark, sample_dir("sf0.01")), "doc_id", "licenses"
    ) == sorted(expected)


def test_handles_edge_case_documents_and_catalog_entries(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Eat what you cook.")
    extra_licenses = [("Twin", "eat, what you cook"), ("Twin", "Eat what you cook")]
    extra_licenses += [("Blank", "..."), ("Null", None), (None, "one")]
    catalog_df = read_licenses(spark, str(tmp_path)).union(
        make_df(spark, "license_id string, text string", extra_licenses)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "EAT WHAT YOU COOK"),
        (None, "EAT WHAT YOU COOK"),
    ]

    by_id = index_by_key(
        scan_licenses(with_conflicting_columns(documents(spark, rows)), catalog_df),
        "doc_id",
    )

    assert (by_id[None]["license_id"], by_id.pop(None)["licenses"]) == (
        "House-1.0",
        ["House-1.0", "Twin"],
    )
    assert values(by_id.values(), "doc_id", "licenses") == [
        (i, []) for i in range(len(EDGE_CASE_TEXTS))
    ]
    assert scan_licenses(documents(spark, []), catalog_df).isEmpty()
