import textwrap

from tests.llm.corpora import create_documents_df, edge_case_rows, random_text
from tests.support.compare import stored_rows
from tests.support.session import get_physical_plan
from tillstar.llm import queries
from tillstar.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    LICENCE_TEXTS,
    load_licence_files,
)
from tillstar.llm.licences import scan_licences


def collect_licences(spark, rows, catalogue_df=None) -> dict:
    results = scan_licences(
        create_documents_df(spark, rows, "licence", "digest", "lines"), catalogue_df
    ).collect()
    assert len(results) == len({doc_id for doc_id, _ in rows})
    return {row.doc_id: (row.text_licence, row.licences) for row in results}


def disguised(text: str) -> str:
    """Reformat the text as a source comment with different case, wrapping and spelling, under a fake copyright header."""
    respelled = (
        text.replace("icens", "icenc")
        .replace(" and ", " & ")
        .replace("HOLDER", "OWNER")
        .replace('"', "”")
    )
    wrapped = textwrap.wrap(respelled.swapcase(), 30, break_long_words=False)
    lines = ["Copyright (c) 2031 Jo Example", "© Example Ltd", *wrapped]
    return "".join(f" * {line}\r\n" for line in lines)


def test_detects_every_known_licence_after_reformatting(spark):
    rows = list(enumerate(map(disguised, LICENCE_TEXTS.values())))
    assert collect_licences(spark, rows) == {
        doc_id: (name, [name]) for doc_id, name in enumerate(LICENCE_TEXTS)
    }


def test_detects_full_text_of_long_licences(spark):
    names = [
        "Apache-2.0",
        "CC-BY-3.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "MPL-2.0",
        "Unlicense",
    ]
    names += ["GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only"]
    texts = load_licence_files()
    apache = texts["Apache-2.0"]
    # The copyright holder and the altered wording are fictitious.
    cases = [
        *((name, texts[name]) for name in names),
        *(
            (name, textwrap.indent(texts[name].upper(), "# ").replace("\n", "\r\n"))
            for name in names
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2031 Jo Example"),
        ),
        (None, apache.replace("irrevocable", "revocable")),
    ]
    detected = collect_licences(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    assert [detected[doc_id][0] for doc_id in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_match_allows_title_but_rejects_modified_wording(spark):
    mit = LICENCE_TEXTS["MIT"]
    rows = [
        (1, f"The MIT License (MIT)\n\n{mit}"),
        (2, mit.replace("without restriction", "with restriction")),
    ]
    assert collect_licences(spark, [*rows, (3, f"{mit} Not for sale.")]) == {
        1: ("MIT", ["MIT"]),
        2: (None, []),
        3: (None, []),
    }


def test_notices_match_whole_lines_only(spark):
    notices = "// SPDX-License-Identifier: MPL-2.0\nLICENCED UNDER CC BY-SA 4.0!\nAll rights reserved."
    rows = [
        (1, f"{random_text(1, 50_000)}\n{notices}"),
        (2, "This is not released under the MIT License."),
    ]
    assert collect_licences(spark, rows) == {
        1: (None, ["CC-BY-SA-4.0", ALL_RIGHTS_RESERVED, "MPL-2.0"]),
        2: (None, []),
    }


def test_edge_case_rows_have_no_licence_and_duplicate_ids_are_merged(spark):
    rows = [
        *edge_case_rows(),
        (60, "Copyright 2031 Jo Example"),
        (50, LICENCE_TEXTS["ISC"]),
        (None, "Released under CC0"),
    ]
    expected = {doc_id: (None, []) for doc_id, _ in rows} | {
        50: ("ISC", ["ISC"]),
        None: ("CC0-1.0", ["CC0-1.0"]),
    }
    assert collect_licences(spark, rows) == expected
    assert collect_licences(spark, []) == {}


def test_supports_custom_licence_catalogue(spark):
    entries = [
        ("B", "Share, whilst fair."),
        ("A", "share while fair"),
        ("Blank", "..."),
        (None, "x"),
        ("C", None),
    ]
    catalogue_df = spark.createDataFrame(entries, "licence string, text string")
    rows = [(1, "SHARE\nwhile fair"), (2, ""), (3, "x")]
    assert collect_licences(spark, rows, catalogue_df) == {
        1: ("A", ["A", "B"]),
        2: (None, []),
        3: (None, []),
    }


def test_report_detects_sample_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for name, line in notices.items() if line in row["text"].split("\n")
        )
        for row in stored_rows(sample_dir, "documents")
    }
    report_df = queries.document_licences(spark, sample_dir)
    assert not any(
        node in get_physical_plan(report_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert dict(report_df.select("doc_id", "licences").collect()) == expected
    assert any(expected.values())
