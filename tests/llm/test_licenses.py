"""Tests for license detection. All files and copyright holders are fictional."""

import itertools
import math
import re
import textwrap
from collections import Counter

import pytest

from salesmart.llm.license_templates import TEMPLATES, load_full_texts
from salesmart.llm.licenses import match_templates, scan_licenses
from salesmart.operators.frames import create_small_df
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

BSD = "BSD-3-Clause"
FULL_LICENSE_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    return create_small_df(spark, rows, "path string, text string")


def test_scores_match_dense_tf_idf_cosine_similarity(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *itertools.pairwise(words)])

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_best_match(notice_vector: dict) -> tuple:
        score, name = max(
            (
                sum(
                    weight * notice_vector.get(term, 0)
                    for term, weight in vectorize(text).items()
                ),
                name,
            )
            for name, text in TEMPLATES
        )
        return name, pytest.approx(score, abs=1e-6)

    license_texts = [text for text in FULL_LICENSE_TEXTS.values() if len(text) > 99]
    texts = [
        f"Copyright Exämple. {text[:-8]} {generate_text(1, 4)}"
        for text in license_texts
    ]
    notices_df = create_small_df(
        spark, enumerate([*texts, "zzz"]), "id int, text string"
    )
    result_df = match_templates(
        notices_df, create_small_df(spark, TEMPLATES, "license string, text string")
    )
    assert to_sorted_rows(result_df) == [
        (n, *find_best_match(vectorize(text))) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(result_df))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_files_use_declared_license_or_inherit_nearest(
    spark, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    gpl_source = (
        "# " + FULL_LICENSE_TEXTS["GPL-3.0"].replace("\n", "\n# ") + "\nimport os\n"
    )
    trailing_notice_text = f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0."
    inherited_mit = ("MIT", "inherited", "a/LICENSE")
    cases = [
        (
            "a/LICENSE",
            f"Copyright Example\n\n{FULL_LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/COPYING", "ask first", "NOASSERTION", "license_file", "a/COPYING"),
        *((f"a/src/{n % 3}/{n}.py", "pass", *inherited_mit) for n in range(300)),
        *[("/a//null.py", None, *inherited_mit)] * 2,
        ("a/license.py", "def is_licensed(user): ...", *inherited_mit),
        ("a/library/x.c", "", *inherited_mit),
        (
            "a/lib/licence.md",
            FULL_LICENSE_TEXTS[BSD],
            BSD,
            "license_file",
            "a/lib/licence.md",
        ),
        ("a/lib/deep/er/x.c", "int x;", BSD, "inherited", "a/lib/licence.md"),
        ("a/lib/own.py", gpl_source, "GPL-3.0", "header", "a/lib/own.py"),
        ("a/odd/LICENSE", None, "NOASSERTION", "license_file", "a/odd/LICENSE"),
        ("a/odd/x", "text", "NOASSERTION", "inherited", "a/odd/LICENSE"),
        ("b/long.txt", trailing_notice_text, "CC-BY-NC-4.0", "header", "b/long.txt"),
        ("b/none.txt", "A driving licence is needed.", None, None, None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, None, None, None, None),
    ]
    files_df = with_conflicting_columns(
        make_files_df(spark, [case[:2] for case in cases]), "license", "folder", "id"
    )
    result_df = scan_licenses(files_df).select(
        "path", "license", "license_origin", "license_path", "id"
    )
    expected = [(path, *license_info, "in the way") for path, _, *license_info in cases]
    assert sorted(to_sorted_rows(result_df), key=repr) == sorted(expected, key=repr)


def test_detects_declared_license_regardless_of_surrounding_text(spark):
    mit_notice = "Released under the MIT License."
    copyright_line = "Copyright 2020 Example Corp"
    paragraphs = re.split("(?=THIS SOFTWARE IS)", FULL_LICENSE_TEXTS[BSD])
    wrapped_bsd = "\n\n".join(textwrap.fill(paragraph, 50) for paragraph in paragraphs)
    rights_notice = f"{copyright_line}\nAll rights reserved."
    filler_text = "\n".join(
        f"{generate_text(n, 9)} has a normal distribution." for n in range(200)
    )
    cases = [
        (f"{copyright_line}\n{mit_notice}", "MIT"),
        (
            f"Heights follow a normal distribution in most of the groups we saw. {mit_notice}",
            "MIT",
        ),
        (f"{filler_text}\n{mit_notice}\n{filler_text}", "MIT"),
        (
            f"# SPDX-License-Identifier: MIT\n# {copyright_line}\n# {generate_text(1, 30)}\nimport os",
            "MIT",
        ),
        (f"{rights_notice}\n\n{mit_notice}", "MIT"),
        (f"{rights_notice}\n\n{wrapped_bsd}\n\nint x;\n\n{filler_text}", BSD),
        (
            textwrap.indent(f"{rights_notice}\n\n{wrapped_bsd}", " * ", bool).replace(
                "\n", "\r\n"
            ),
            BSD,
        ),
        (f"{rights_notice}\n{filler_text}", "LicenseRef-Proprietary"),
        (
            f"// {copyright_line}. All rights reserved.\n// Use is governed by the LICENSE file.",
            None,
        ),
        (filler_text, None),
    ]
    result_df = scan_licenses(
        make_files_df(spark, [(str(n), text) for n, (text, _) in enumerate(cases)])
    )
    expected = {str(n): name for n, (_, name) in enumerate(cases)}
    assert dict(result_df.select("path", "license").collect()) == expected


def test_long_licenses_are_detected_from_full_text_and_inherited(spark):
    names = {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    }
    texts, rows = dict(load_full_texts()), []
    for name in names:
        # Projects often leave out the appendix, which quotes the standard header.
        terms = re.split(r"END OF TERMS AND CONDITIONS|\nExhibit A - ", texts[name])[0]
        rows.append(
            (f"{name}/LICENSE", f"Copyright Example\n\n{textwrap.fill(terms, 60)}")
        )
        rows.append((f"{name}/src/x.c", "int x;"))
    results = scan_licenses(make_files_df(spark, rows)).collect()
    assert {row.path: row.license for row in results} == {
        p: p.split("/")[0] for p, _ in rows
    }
    assert min(row.license_score for row in results) > 0.85


def test_custom_templates_with_tied_scores_and_root_license(spark):
    rows = [("One", "share it"), *[("Two", "share it")] * 2, (None, "x"), ("No", None)]
    templates_df = create_small_df(spark, rows, "license string, text string")
    result_df = scan_licenses(
        make_files_df(spark, [("LICENSE", "Share it!"), ("x/y", "")]), templates_df
    )
    assert (
        to_sorted_rows(result_df.select("license", "license_score")) == [("Two", 1)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
