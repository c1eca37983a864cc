import textwrap

from tests.llm.support import create_test_df, random_text
from tests.support import get_physical_plan, collect_sorted_rows
from wardhouse.llm.license_templates import TEMPLATES
from wardhouse.llm.licenses import scan_licenses


def files(spark, rows):
    return create_test_df(spark, rows, "doc_id long, path string, text string")


def test_identifies_license_notices_embedded_in_text(spark):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    notices = [
        (
            name,
            textwrap.indent(
                textwrap.fill(f"Copyright 2020 Example Ltd. {text}", 78), " * "
            ),
        )
        for name, text in longest_templates.items()
    ]
    notices += [
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0"),
        ("CC-BY-SA-4.0", f"{random_text(1, 80)}. Text is licensed under CC BY-SA 4.0"),
        ("MIT", "This project is distributed under the MIT license."),
        (
            "MIT",
            f"{random_text(2, 80)}. Licensed under MIT\nsoftware {random_text(3, 80)}",
        ),
        ("GPL-3.0", "# Released under the GNU GPL v3"),
        (None, "She lost her driving license in the public library."),
        (None, "Copyright 2020 Example Ltd."),
    ]
    rows = [
        (n, f"r/{n}.c", f"{random_text(n, 50)}\n{notice}\n{random_text(n, 50)}")
        for n, (_, notice) in enumerate(notices)
    ]
    result = scan_licenses(files(spark, rows))
    assert [
        name for _, name in collect_sorted_rows(result.select("doc_id", "license"))
    ] == [name for name, _ in notices]
    assert result.filter("size(other_licenses) > 0").isEmpty()
    assert "Python" not in get_physical_plan(result)


def test_files_inherit_from_nearest_license_file(spark):
    file_tree = {
        "a/LICENSE": ("MIT License", "MIT", "a/LICENSE"),
        "a/x/y/deep.py": ("code", "MIT", "a/LICENSE"),
        "a/x/license.py": ("ISC License", "ISC", "a/x/license.py"),
        "a/x/LICENSE": ("ask us", "MIT", "a/LICENSE"),
        "a/reserved.py": ("All rights reserved.", "MIT", "a/LICENSE"),
        "a/vendor/COPYING.txt": ("GNU GPL v3", "GPL-3.0", "a/vendor/COPYING.txt"),
        "./a//vendor/lib/z.c": (None, "GPL-3.0", "a/vendor/COPYING.txt"),
        "ab/other.py": ("", None, None),
        "ab/license_check.py": ("ISC License", "ISC", "ab/license_check.py"),
        "c/MIT-LICENSE": ("MIT License", "MIT", "c/MIT-LICENSE"),
        "c/main.rb": ("code", "MIT", "c/MIT-LICENSE"),
        "d/LICENSE-2.0.txt": ("Apache 2.0 License", "Apache-2.0", "d/LICENSE-2.0.txt"),
        "d/Main.java": ("code", "Apache-2.0", "d/LICENSE-2.0.txt"),
    }
    result = scan_licenses(
        files(
            spark,
            [(n, path, text) for n, (path, (text, *_)) in enumerate(file_tree.items())],
        )
    )
    assert collect_sorted_rows(
        result.select("doc_id", "license", "declared_in", "origin")
    ) == [
        (
            n,
            name,
            source,
            "own" if source == path else "inherited" if source else "none",
        )
        for n, (path, (_, name, source)) in enumerate(file_tree.items())
    ]


def test_bundled_licenses_are_listed_and_inherited(spark):
    bundled_notice = "Licensed under the GNU General Public License, version 3 only\nAll rights reserved."
    file_tree = {
        "a/LICENSE": f"MIT License\n\n{random_text(1, 20)}\n\n{bundled_notice}",
        "a/main.c": "code",
        "a/own.c": "ISC License\nISC License\nSee also:\nthe GNU General Public License.",
        "b/none.c": "code",
    }
    result = scan_licenses(
        files(spark, [(n, *file) for n, file in enumerate(file_tree.items())])
    )
    actual = [
        (row.license, row.other_licenses) for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [
        ("MIT", ["GPL-3.0"]),
        ("MIT", ["GPL-3.0"]),
        ("ISC", []),
        (None, []),
    ]


def test_detects_all_licenses_in_spdx_expression(spark):
    expressions = {
        "MIT OR Apache-2.0": ("Apache-2.0", ["MIT"]),
        "((GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause) AND ISC": (
            "BSD-3-Clause",
            ["GPL-2.0", "ISC"],
        ),
        "LGPL-2.1-or-later": ("LGPL-2.1", []),
        "LicenseRef-House": (None, []),
    }
    rows = [
        (n, f"{n}.c", f"/* SPDX-License-Identifier: {text} */\nint x;")
        for n, text in enumerate(expressions)
    ]
    actual = scan_licenses(files(spark, rows)).orderBy("doc_id").collect()
    assert [(row.license, row.other_licenses) for row in actual] == list(
        expressions.values()
    )


def test_handles_edge_case_rows_and_tied_templates(spark):
    templates = [("B", "house licence"), ("A", "house licence")]
    notice = "House Licence"
    rows = [
        (1, None, notice),
        (1, None, notice),
        (2, None, None),
        (3, "f", f"{random_text(1, 500_000)}\n{notice}"),
    ]
    result = scan_licenses(
        files(spark, [*rows, (4, "", ""), (None, "LICENSE", notice)]),
        templates=templates,
    )
    expected = [(1, "A", 1.0), (2, None, None), (3, "A", 1.0), (4, None, None)]
    assert (
        collect_sorted_rows(result.select("doc_id", "license", "similarity"))
        == expected
    )
    assert scan_licenses(files(spark, [])).isEmpty()
