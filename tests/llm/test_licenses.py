"""Test detection of license notices, license files and inheritance on a synthetic file tree."""

import math
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns
from tests.sessions import as_if_large
from viewrank.llm.license_templates import FULL_TEXTS, PROPRIETARY, LICENSE_TEMPLATES
from viewrank.llm.licenses import UNKNOWN, scan_licenses

FILES_SCHEMA = "doc_id long, path string, text string"
WRAPPED_MIT = "Copyright 2020 A. Nobody\n\n" + LICENSE_TEMPLATES["MIT"][-1].replace(
    ", ", ",\n"
)
BSD_TERMS = LICENSE_TEMPLATES["BSD-3-Clause"][-1]
GPL_HEADER = (
    "# "
    + LICENSE_TEMPLATES["GPL-2.0"][-1].replace(" the ", "\n# the ")
    + "\n\nimport os\n"
)
TWO_NOTICES = (
    "All rights reserved.\n" + "filler " * 100_000 + "\nLicensed under CC BY-NC 4.0."
)

FILE_TREE_CASES = [
    ("a/LICENSE", WRAPPED_MIT, "MIT", "license_file", "a/LICENSE"),
    ("a/src/deep/x.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("a/src/deep/x.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
    ("a/empty", "", "MIT", "inherited", "a/LICENSE"),
    ("a/null", None, "MIT", "inherited", "a/LICENSE"),
    (
        "a/license.py",
        "Renew your driving license today.",
        "MIT",
        "inherited",
        "a/LICENSE",
    ),
    ("a/y.py", GPL_HEADER, "GPL-2.0", "notice", "a/y.py"),
    ("a/z.c", "// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1", "notice", "a/z.c"),
    ("a/long.txt", TWO_NOTICES, "CC-BY-NC-4.0", "notice", "a/long.txt"),
    ("a/v/copying.md", BSD_TERMS, "BSD-3-Clause", "license_file", "a/v/copying.md"),
    ("a/v/w/x.c", "int x;", "BSD-3-Clause", "inherited", "a/v/copying.md"),
    ("a/vw/x.c", "int x;", "MIT", "inherited", "a/LICENSE"),
    ("a/own/LICENSE", "Ask us first.", UNKNOWN, "license_file", "a/own/LICENSE"),
    ("a/own/x.c", "int x;", UNKNOWN, "inherited", "a/own/LICENSE"),
    ("b/x.txt", "Intro\nAll rights reserved.", PROPRIETARY, "notice", "b/x.txt"),
    ("b/y.txt", "no terms", UNKNOWN, "none", None),
    (
        "c/LICENSE-A",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "c/LICENSE-A",
    ),
    (
        "c/LICENSE-B",
        "Released under the ISC License.",
        "ISC",
        "license_file",
        "c/LICENSE-B",
    ),
    ("c/tied", "x", "MIT", "inherited", "c/LICENSE-A"),
    (
        None,
        "Licensed under the Apache License, Version 2.0.",
        "Apache-2.0",
        "notice",
        None,
    ),
    (None, None, UNKNOWN, "none", None),
]


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, large):
    files_df = make_df_with_conflicting_columns(
        spark, [(None, *row[:2]) for row in FILE_TREE_CASES], FILES_SCHEMA
    )
    with as_if_large(spark) if large else nullcontext():
        result_df = scan_licenses(files_df).select(
            "path", "license", "origin", "declared_in"
        )
        assert_same_rows(
            result_df, [(path, *expected) for path, _, *expected in FILE_TREE_CASES]
        )


def read_package_license(package):
    return (Path(__file__).parent / "license_files" / f"{package}.txt").read_text()


def make_license_header(text):
    return "".join(f"# {line}\n" for line in text.splitlines()) + "\nimport os\n"


def test_identifies_full_license_texts_in_license_files_and_headers(spark):
    license_texts = [
        (name, f"Copyright 2020 A. Nobody\n\n{text}")
        for name, text in FULL_TEXTS.items()
    ]
    bsd_with_separate_third_clause = read_package_license("py4j").replace(
        "\n\n- Redistributions", "\n- Redistributions"
    )
    for text in (
        read_package_license("zstandard"),
        read_package_license("py4j"),
        bsd_with_separate_third_clause,
    ):
        license_texts.append(("BSD-3-Clause", text))
    cases = [
        (f"{index}/{file}", content, name)
        for index, (name, text) in enumerate(license_texts)
        for file, content in [
            ("LICENSE", text),
            ("src/x.c", "int x;"),
            ("y.py", make_license_header(text)),
        ]
    ]
    result_rows = scan_licenses(
        make_df_with_conflicting_columns(
            spark, [(None, *row[:2]) for row in cases], FILES_SCHEMA
        )
    ).collect()
    assert {row.path: row.license for row in result_rows} == {
        path: name for path, _, name in cases
    }
    assert min(row.cosine for row in result_rows) > 0.9


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_lists_all_licenses_for_file_or_directory(spark, large):
    mit_notice = "Released under the MIT License."
    by_nc_notice = "Licensed under CC BY-NC 4.0."
    amended_mit = FULL_TEXTS["MIT"].replace("\n\n", f"\n\n{by_nc_notice}\n\n", 1)
    # Synthetic variant of a known license text, distinguishable only by its title.
    cc_variant = FULL_TEXTS["CC-BY-SA-4.0"].replace(
        "-ShareAlike", "-NonCommercial-ShareAlike"
    )
    cases = [
        ("both.txt", f"{mit_notice}\n{by_nc_notice}", ["CC-BY-NC-4.0", "MIT"]),
        ("amended.txt", amended_mit, ["CC-BY-NC-4.0", "MIT"]),
        ("plain.txt", "no terms", []),
        ("dual/LICENSE-MIT", FULL_TEXTS["MIT"], ["MIT"]),
        ("dual/LICENSE-APACHE", FULL_TEXTS["Apache-2.0"], ["Apache-2.0"]),
        ("dual/src/x.c", "int x;", ["Apache-2.0", "MIT"]),
        ("dual/own/LICENSE", by_nc_notice, ["CC-BY-NC-4.0"]),
        ("dual/own/COPYING", "Ask us first.", ["CC-BY-NC-4.0", UNKNOWN]),
        ("dual/own/x.c", "int x;", ["CC-BY-NC-4.0", UNKNOWN]),
        (
            "bsd/LICENSE",
            read_package_license("zstandard"),
            ["BSD-3-Clause", PROPRIETARY],
        ),
        ("bundle/LICENSE", "\n\n".join(FULL_TEXTS.values()), sorted(FULL_TEXTS)),
        ("sibling/LICENSE", cc_variant, ["CC-BY-NC-SA-4.0"]),
        *[(f"{name}/LICENSE", text, [name]) for name, text in FULL_TEXTS.items()],
    ]
    files_df = make_df_with_conflicting_columns(
        spark, [(None, *row[:2]) for row in cases], FILES_SCHEMA
    )
    with as_if_large(spark) if large else nullcontext():
        result_rows = scan_licenses(files_df).collect()
    assert {row.path: row.licenses for row in result_rows} == {
        path: names for path, _, names in cases
    }


def test_tf_idf_cosine_similarity_is_inherited_from_root_license(spark):
    files_df = make_df_with_conflicting_columns(
        spark, [(1, "LICENSE", "license free free now"), (2, "a/b", "")], FILES_SCHEMA
    )
    # Including the SPDX tag, there are two templates: "license" is in 2, "free" in 1, "now" in 0.
    idf_free = 1 + math.log(3 / 2)
    idf_now = 1 + math.log(3)
    tf_idf_free = (1 + math.log(2)) * idf_free
    expected_cosine = (
        (1 + tf_idf_free * idf_free)
        / math.hypot(1, tf_idf_free, idf_now)
        / math.hypot(1, idf_free)
    )
    result_rows = scan_licenses(
        files_df, {"X": ["free license"]}, min_cosine=0.5
    ).collect()
    assert [(row.license, row.cosine) for row in result_rows] == [
        ("X", pytest.approx(expected_cosine))
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(
        make_df_with_conflicting_columns(spark, [], FILES_SCHEMA)
    ).isEmpty()
