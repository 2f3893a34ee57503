"""All files in this module are synthetic test data."""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tablewright.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from tablewright.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted_rows,
    sample_documents,
    make_partitioned_df,
)

SCHEMA = "doc_id long, repository string, path string, text string"
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-Proprietary",
}


def match_licenses(texts, templates=TEMPLATES, threshold=0.75):
    return [
        column.to_pylist()
        for column in LicenseMatcher(templates, threshold).best(
            pa.array(texts, pa.string())
        )
    ]


def as_header_comment(text):
    return textwrap.indent(
        f"Copyright 2020 Some Body. All rights reserved.\n \n{textwrap.fill(text, 60)}",
        " * ",
        bool,
    )


def test_detects_each_template_in_comment_at_any_position():
    texts = [
        f"{random_text(n, 50 * (n % 3))}\n\n{as_header_comment(template_text)}\n\n{random_text(n, 200)}"
        for n, (_, template_text) in enumerate(TEMPLATES)
    ]
    assert match_licenses(texts)[0] == [license_id for license_id, _ in TEMPLATES]


def test_unrelated_license_mentions_and_edge_cases_do_not_match():
    texts = [
        "She lost her driving license in version 2.",
        "Released under the Frobnicator License.",
        "Of the.",
        "Mit.",
    ]
    texts += EDGE_CASE_TEXTS[1:]
    assert match_licenses(texts) == [[None] * len(texts)] * 2


def test_similarity_matches_tf_idf_cosine():
    templates = [("A", "free to use and to share"), ("B", "not free to copy")]
    text = "free free to share widely"

    def compute_tf_idf(document):
        doc_freqs = {
            word: sum(word in template_text.split() for _, template_text in templates)
            for word in document.split()
        }
        weights = {
            w: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freqs[w])))
            for w, n in Counter(document.split()).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(word, 0)
        for word, weight in compute_tf_idf(text).items()
    )
    assert match_licenses([text], templates, 0.1) == [["A"], [pytest.approx(cosine)]]


def test_detects_licenses_only_in_sample_documents_with_notices(tables):
    texts = [text for _, text in sample_documents(tables)]
    declared_licenses = [
        {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        for text in texts
    ]
    assert set().union(*declared_licenses) == set(NOTICES.values())
    for text, declared, detected in zip(
        texts, declared_licenses, match_licenses(texts)[0]
    ):
        assert (
            detected in declared
            if declared
            else detected is None or re.search("(?i)licen|reserved", text)
        )


def test_files_inherit_from_nearest_license_file_in_repository(spark):
    code = random_text(1, 50)
    no_license = (None, None, None)
    cases = [
        ((1, "r", "LICENSE", LICENSE_TEXTS["MIT"]), ("MIT", "license_file", "LICENSE")),
        ((2, "r", "./a//b/c.py", code), ("MIT", "inherited", "LICENSE")),
        ((2, "r", "./a//b/c.py", code), ("MIT", "inherited", "LICENSE")),
        (
            (3, "r", "lib/COPYING.txt", LICENSE_TEXTS["GPL-2.0"]),
            ("GPL-2.0", "license_file", "lib/COPYING.txt"),
        ),
        (
            (4, "r", "lib/licence-b", LICENSE_TEXTS["ISC"]),
            ("ISC", "license_file", "lib/licence-b"),
        ),
        ((5, "r", "lib/x/y.c", None), ("GPL-2.0", "inherited", "lib/COPYING.txt")),
        (
            (
                6,
                "r",
                "lib/z.c",
                f"{random_text(2, 100_000)}\n{LICENSE_TEXTS['MPL-2.0']}",
            ),
            ("MPL-2.0", "header", "lib/z.c"),
        ),
        ((7, "r", "library/licensed.c", ""), ("MIT", "inherited", "LICENSE")),
        ((8, "r", "odd/LICENSE", code), ("NOASSERTION", "license_file", "odd/LICENSE")),
        ((9, "r", "odd/a.c", code), ("NOASSERTION", "inherited", "odd/LICENSE")),
        ((10, "s", "lib/a.c", code), no_license),
        (
            (11, None, "UNLICENSE", LICENSE_TEXTS["Unlicense"]),
            ("Unlicense", "license_file", "UNLICENSE"),
        ),
        ((None, None, None, None), ("Unlicense", "inherited", "UNLICENSE")),
    ]
    files_df = make_partitioned_df(spark, [file for file, _ in cases], SCHEMA)
    assert collect_sorted_rows(scan_licenses(files_df).drop("similarity")) == sort_rows(
        (*file[:3], *expected) for file, expected in cases
    )
    assert scan_licenses(files_df.limit(0)).collect() == []
