"""Tests that licence detection ignores formatting but rejects changes in wording."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from quotefolio.llm import licence_texts, queries
from quotefolio.llm.licence_texts import known_licences, read_licences
from quotefolio.llm.licences import build_catalogue, scan_licences
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

BSD = licence_texts.TEXTS["BSD-3-Clause"][0]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def make_catalogue(spark, rows):
    return build_catalogue(spark.createDataFrame(rows, "licence string, text string"))


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    # The copyright holders in this test are fictitious.
    bsd_with_changed_bullets = BSD.replace("1.", "a)").replace("2.", "*")
    https_header = licence_texts.APACHE_HEADER.replace("http", "https")
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd.\r\n{licence_texts.MIT}",
            ["MIT"],
        ),
        (
            licence_texts.MIT.upper()
            .replace('"', "“")
            .replace("SUBLICENSE", "sub-licence"),
            ["MIT"],
        ),
        (
            textwrap.indent(f"© Nobody\n{textwrap.fill(licence_texts.ISC, 31)}", " * "),
            ["ISC"],
        ),
        (textwrap.fill(licence_texts.MIT, 16, break_long_words=False), ["MIT"]),
        (bsd_with_changed_bullets.replace(" HOLDER", "\nOWNER"), ["BSD-3-Clause"]),
        (
            f"Copyright 2031 Nobody. All rights reserved.\n{BSD}",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (https_header.replace(" and ", " & "), ["Apache-2.0"]),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    result = scan_licences(docs, known_licences(spark))
    assert_same_rows(
        result.select("doc_id", "is_licence", "licences"),
        [
            (doc_id, True, expected_licences)
            for doc_id, (_, expected_licences) in enumerate(cases)
        ],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence texts of Debian"
)
def test_matches_long_licences_by_full_text_digest(spark):
    filenames = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "MPL-2.0": "MPL-2.0"}
    cases = []
    for licence, filename in filenames.items():
        text = (SYSTEM_LICENCES / filename).read_text()
        commented_text = textwrap.indent(
            text.upper().replace("LICENSE", "LICENCE"), "# "
        )
        cases += [
            (text, licence),
            (commented_text, licence),
            (text.replace(" not ", " ", 1), None),
        ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    matches = scan_licences(docs, known_licences(spark)).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_same_rows(
        matches.filter("scope = 'text'").drop("scope"),
        [(doc_id, licence) for doc_id, (_, licence) in enumerate(cases) if licence],
    )


def test_does_not_match_modified_text_or_mentions(spark):
    texts = [
        licence_texts.MIT.replace("is hereby granted", "is not granted"),
        licence_texts.MIT[:-40],
        "It was never released under the MIT License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ]
    result = scan_licences(documents(spark, enumerate(texts)), known_licences(spark))
    assert result.select("is_licence", "licences").collect() == [(False, [])] * len(
        texts
    )


def test_detects_embedded_notices(spark):
    catalogue = make_catalogue(spark, [("A", "Free for all."), ("B", "Keep out")])
    rows = [
        (1, "Hello.\n \nfree for\nALL\n\nBye."),
        (2, "Hello\nKeep out!\nFree for all. Or not."),
    ]
    result = scan_licences(documents(spark, rows), catalogue).filter("NOT is_licence")
    assert_same_rows(
        result.selectExpr("doc_id", "inline(matches)"),
        [
            (1, "A", "paragraph"),
            (2, "A", "sentence"),
            (2, "B", "line"),
            (2, "B", "sentence"),
        ],
    )


def test_handles_edge_case_rows(spark):
    shared_text = generate_text("shared", 40)
    licence_rows = [
        ("A", shared_text),
        ("A", shared_text),
        ("B", shared_text),
        (None, "é"),
        ("C", None),
        ("D", "--"),
    ]
    rows = make_edge_case_documents()
    result = scan_licences(
        documents(spark, rows, "digest", "licence"), make_catalogue(spark, licence_rows)
    )

    def compute_expected(text):
        digest = hashlib.sha256(
            "".join(filter(str.isalnum, text.lower())).encode()
        ).hexdigest()
        return digest, text == shared_text, ["A", "B"] * (shared_text in text)

    assert_same_rows(
        result.drop("matches"),
        [(doc_id, *compute_expected(text or "")) for doc_id, text in rows],
    )


@pytest.mark.parametrize("rows, known", [([], [("A", "a")]), ([(1, "a")], [])])
def test_handles_empty_tables(spark, rows, known):
    result = scan_licences(documents(spark, rows), make_catalogue(spark, known))
    assert result.select("licences").collect() == [([],)] * len(rows)


def test_reads_catalogue_from_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as\nyou like.")
    catalogue = read_licences(spark, str(tmp_path))
    result = scan_licences(documents(spark, [(1, "do as you like")]), catalogue)
    assert result.first().licences == ["Own-1.0"]


def test_query_detects_sample_notices_without_python_udfs(spark, sample_folder):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    expected = [
        (
            doc_id,
            sorted({notices[line] for line in text.split("\n") if line in notices}),
        )
        for doc_id, text in read_sample_rows(
            sample_folder, "documents", "doc_id", "text"
        )
    ]
    result = queries.licence_matches(spark, sample_folder)
    assert_same_rows(result.select("doc_id", "licences"), expected)
    assert "Python" not in get_physical_plan(result)
