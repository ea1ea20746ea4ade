import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tallyhouse.llm.license_templates import (
    COMMON_TEMPLATES,
    COPYLEFT,
    PERMISSIVE,
    Template,
    read_templates,
)
from tallyhouse.llm.licenses import document_licenses, scan_licenses
from tests.comparing import collect_rows
from tests.llm.corpora import collect_by_id, generate_text, create_texts_df

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def get_license_text(spdx_id: str) -> str:
    return max(
        (template.text for template in COMMON_TEMPLATES if template.license == spdx_id),
        key=len,
    )


def test_detects_corpus_notices_without_false_positives(spark, corpus, corpus_dir):
    results = collect_by_id(document_licenses(spark, corpus_dir))
    assert len(results) == len(corpus) and {
        row["license"] for row in results.values()
    } == {None, *LICENSE_NOTICES.values()}
    for document in corpus:
        text = " ".join((document["text"] or "").lower().split())
        expected_licenses = {
            spdx_id
            for notice, spdx_id in LICENSE_NOTICES.items()
            if notice.lower()[:-1] in text
        }
        assert {
            match["license"] for match in results[document["doc_id"]]["matches"]
        } == expected_licenses


def test_identifies_each_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
        for template in COMMON_TEMPLATES
    ]
    results = collect_by_id(scan_licenses(create_texts_df(spark, enumerate(texts))))
    for doc_id, (spdx_id, category, text) in enumerate(COMMON_TEMPLATES):
        (match,) = results[doc_id]["matches"]
        assert list(match.values()) == [
            spdx_id,
            category,
            1.0,
            30,
            30 + len(text.split()),
        ]


def test_modified_license_in_comments_takes_precedence_over_all_rights_reserved(spark):
    # The copyright holder is fictional.
    modified_license = (
        get_license_text("BSD-3-Clause")
        .replace("the copyright holder nor", "Example Ltd nor")
        .replace('"', "“")
        .upper()
    )
    text = "// Copyright Example Ltd. All rights reserved.\n" + textwrap.indent(
        textwrap.fill(modified_license, 40), "// "
    )
    (row,) = collect_rows(scan_licenses(create_texts_df(spark, [(1, text)])))
    assert (row["license"], row["category"], len(row["matches"])) == (
        "BSD-3-Clause",
        PERMISSIVE,
        2,
    )
    assert 0.95 < row["dice"] < 1


def test_length_pruning_matches_brute_force_search(spark):
    templates = [
        Template(f"L{size}", PERMISSIVE, generate_text(size, size, vocabulary=4))
        for size in (1, 4, 7, 12, 20, 60)
    ]
    texts = [generate_text(100 + seed, seed % 30, vocabulary=5) for seed in range(90)]
    results = collect_by_id(
        scan_licenses(create_texts_df(spark, enumerate(texts)), templates, min_dice=0.6)
    )
    for doc_id, text in enumerate(texts):
        bigrams = list(pairwise(text.split()))
        candidates = [(0, None, None)]
        for template in templates:
            template_bigrams = Counter(pairwise(template.text.split()))
            best_by_start = {}
            for start, end in combinations(range(len(bigrams) + 1), 2):
                overlap = (Counter(bigrams[start:end]) & template_bigrams).total()
                best_by_start[start] = max(
                    best_by_start.get(start, (0, 0)),
                    (2 * overlap / (end - start + template_bigrams.total()), overlap),
                )
            candidates += [
                (dice * overlap, template.license, dice)
                for dice, overlap in best_by_start.values()
                if dice >= 0.6
            ]
        assert (results[doc_id]["license"], results[doc_id]["dice"]) == max(
            candidates, key=lambda match: match[0]
        )[1:]
    assert len({row["license"] for row in results.values()}) > 3


def test_detects_long_template_from_file_at_any_offset(spark, tmp_path):
    # The license text is synthetic.
    license_text = generate_text(7, 6000, vocabulary=80)
    (tmp_path / COPYLEFT).mkdir()
    (tmp_path / COPYLEFT / "Long-1.0.txt").write_text(license_text)
    texts = [
        f"{generate_text(1, 10)} {license_text} {generate_text(2, 10)} {license_text}",
        license_text[: len(license_text) // 2],
    ]
    results = collect_by_id(
        scan_licenses(
            create_texts_df(spark, enumerate(texts)),
            [*COMMON_TEMPLATES, *read_templates(tmp_path)],
        )
    )
    expected = [
        ["Long-1.0", COPYLEFT, 1.0, start, start + 6000] for start in (10, 6020)
    ]
    assert [
        list(match.values()) for match in results[0]["matches"]
    ] == expected and results[1]["matches"] == []
    with pytest.raises(ValueError):
        read_templates(tmp_path / COPYLEFT)


def test_handles_edge_case_rows_and_selects_most_restrictive_category(spark):
    dual_license_text = (
        "Distributed under the MIT licence.\nLicensed under CC BY-ND 3.0"
    )
    rows = [
        (1, dual_license_text),
        (1, dual_license_text),
        (None, None),
        (2, "the MIT campus is under a license"),
    ]
    docs = create_texts_df(spark, rows, "license", "matches")
    assert [row["category"] for row in collect_rows(scan_licenses(docs))] == [
        "restricted",
        "restricted",
        None,
        None,
    ]
    with pytest.raises(ValueError):
        scan_licenses(docs, min_dice=0)


def test_empty_corpus_returns_no_rows(spark, no_corpus_dir):
    assert collect_rows(document_licenses(spark, no_corpus_dir)) == []
