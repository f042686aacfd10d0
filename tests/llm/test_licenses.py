"""Test the windowed license search against a brute-force comparison of every window with every template."""

import re
import textwrap
from collections import namedtuple

import pytest

from scanprep.llm import queries
from scanprep.llm.license_notices import build_notice_templates, iter_notices
from scanprep.llm.licenses import NoticeSearch, find_notices, scan_licenses
from scanprep.sources.tables import create_small_table
from tests.llm.corpus import (
    assert_only_built_in_functions,
    replace_random_words,
    generate_text,
    sample_folder,
    read_sample_rows,
    texts_table,
    with_clashing_columns,
)
from tests.support.checks import assert_same_rows, written_tables

TEMPLATES_SCHEMA = "license string, terms string, text string"
Match = namedtuple("Match", "name reserves share strength found first last")


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force(text, templates):
    """Return the containment score of each license detected in the text."""
    text_shingles, matches = get_shingles(text), []
    distinct_shingles = set(text_shingles)
    for name, terms, stride, template_shingles in templates:
        if len(template_shingles & distinct_shingles) / len(template_shingles) < 0.8:
            continue
        stride_shingles = set().union(
            *(
                shingles
                for *_, other_stride, shingles in templates
                if other_stride == stride
            )
        )
        starts = range(-stride, len(text_shingles), stride)
        windows = [
            range(max(start, 0), min(start + 2 * stride, len(text_shingles)))
            for start in starts
        ]
        candidates = [
            (
                template_shingles & {text_shingles[n] for n in window},
                [n for n in window if text_shingles[n] in stride_shingles],
            )
            for window in windows
        ]
        if candidates := [
            candidate
            for candidate in candidates
            if len(candidate[0]) / len(template_shingles) >= 0.8
        ]:
            matched, positions = max((matched for matched, _ in candidates), key=len), [
                n for _, hits in candidates for n in hits
            ]
            containment = len(matched) / len(template_shingles)
            strength = 2 * len(matched) - len(template_shingles)
            matches.append(
                Match(
                    name,
                    terms == "reserved",
                    containment,
                    strength,
                    matched,
                    min(positions),
                    max(positions),
                )
            )
    matches = [
        a
        for a in matches
        if not any(b.strength > a.strength and a.found <= b.found for b in matches)
    ]
    grant_positions = {
        n
        for grant in matches
        if not grant.reserves
        for n in range(grant.first - 40, grant.last + 41)
    }
    valid_matches = [
        match
        for match in matches
        if not (match.reserves and {match.first, match.last} <= grant_positions)
    ]
    return {
        match.name: match.share
        for match in sorted(valid_matches, key=lambda match: match.share)
    }


def shingle_templates(templates):
    shingled = [(name, terms, get_shingles(text)) for name, terms, text in templates]
    return [
        (name, terms, 1 << (len(shingles) + 1).bit_length(), set(shingles))
        for name, terms, shingles in shingled
    ]


def test_query_matches_brute_force_without_python_udfs(spark):
    with written_tables() as intermediate_dfs:
        result_df = queries.document_licenses(spark, sample_folder())
    assert_only_built_in_functions([*intermediate_dfs, result_df])
    templates = shingle_templates(iter_notices())
    docs = read_sample_rows("documents", "doc_id", "text")
    expected = [(doc_id, sorted(brute_force(text, templates))) for doc_id, text in docs]
    assert len({name for _, names in expected for name in names}) >= 5
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_edited_notices_are_found_at_every_offset(spark, no_broadcast):
    templates = [
        (f"L{seed}", "permissive", generate_text(seed, 12 + 9 * seed))
        for seed in range(12)
    ]
    notices = [
        replace_random_words(text, n, n % 8)
        for n in range(24)
        for *_, text in templates
    ] + [templates[3][2]] * 150
    notices.append(" ".join(text for *_, text in templates))
    docs = [
        (
            n,
            f"{generate_text(100 + n, 1 + n % 70)} {notice} {generate_text(900 + n, 40)}",
        )
        for n, notice in enumerate(notices)
    ]
    expected = [
        (n, *match)
        for n, text in docs
        for match in brute_force(text, shingle_templates(templates)).items()
    ]
    assert sum(containment < 0.85 for *_, containment in expected) > 20
    matches_df = find_notices(
        texts_table(spark, docs), create_small_table(spark, templates, TEMPLATES_SCHEMA)
    )
    assert_same_rows(matches_df.select("key.id", "license", "containment"), expected)


def test_each_known_notice_matches_only_its_own_license(spark):
    notices = list(iter_notices())
    docs = [
        (n, f"{generate_text(n, 30)}\n{text}\n{generate_text(n, 9)}")
        for n, (*_, text) in enumerate(notices)
    ]
    scanned_df = scan_licenses(texts_table(spark, docs), build_notice_templates(spark))
    expected = [(n, [name], terms) for n, (name, terms, _) in enumerate(notices)]
    assert_same_rows(scanned_df.select("doc_id", "licenses", "terms"), expected)


def test_realistic_notice_variants_match_only_their_own_license(spark):
    def customize_notice(name, *replacements):
        text = max(
            (text for license_name, _, text in iter_notices() if license_name == name),
            key=len,
        )
        for old, new in replacements:
            assert old in text
            text = text.replace(old, new)
        return text

    # The copyright holders are fictional.
    numbering_edits = ("Redistributions of", "1. Redistributions of"), (
        "Redistributions in",
        "2. Redistributions in",
    )
    holder_edits = (
        "Neither the name of the copyright holder",
        "3. Neither the name of Acme Inc.",
    ), ("holder or", "owner or")
    gnu = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public "
        "License as published by the Free Software Foundation; either version {1} of the License, or (at your option) "
        "any later version. See the GNU {0} Public License for more details."
    )
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
    cases = [
        (
            "BSD-2-Clause",
            customize_notice(
                "BSD-2-Clause",
                *numbering_edits,
                ("the copyright holders and contributors", "the author"),
            ),
        ),
        (
            "BSD-3-Clause",
            customize_notice("BSD-3-Clause", *numbering_edits, *holder_edits),
        ),
        (
            "BSD-3-Clause",
            customize_notice("BSD-3-Clause", *holder_edits).partition(
                "This software is"
            )[0],
        ),
        (
            "MIT",
            customize_notice(
                "MIT",
                ("the authors or copyright holders", "Acme"),
                ("noninfringement", "non-infringement"),
            ),
        ),
        ("MIT-0", "SPDX-License-Identifier: MIT-0"),
        ("ISC", customize_notice("ISC", ("and/or", "and"), ("the author", "Acme"))),
        (
            "Apache-2.0",
            f"{apache} compliance with the License. See http://www.apache.org/licenses/LICENSE-2.0",
        ),
        ("GPL-2.0", gnu.format("General", 2)),
        ("LGPL-2.1", gnu.format("Lesser General", 2.1)),
        (
            "MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy",
        ),
        (
            "MPL-2.0",
            f"Mozilla Public License Version 2.0 {generate_text(1, 300)} 1.12. {customize_notice('MPL-2.0')}",
        ),
        ("CC-BY-NC-2.0", "Photo by A. Nobody, CC BY-NC 2.0"),
        (
            "CC-BY-NC-ND-2.5",
            "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License.",
        ),
    ]
    copyright_line = "Copyright (c) 2009 Acme Inc. All rights reserved."
    terms_by_license = {name: terms for name, terms, _ in iter_notices()}
    rows = [
        (name, "\n * ".join(textwrap.wrap(f"{prefix} {text}")))
        for name, text in cases
        for prefix in ("", copyright_line)
    ]
    expected = [(n, [name], terms_by_license[name]) for n, (name, _) in enumerate(rows)]
    rows.append(
        (
            None,
            f"{copyright_line} This snippet is under the MIT License. {generate_text(2, 300)} {copyright_line}",
        )
    )
    expected.append(
        (len(expected), ["LicenseRef-All-Rights-Reserved", "MIT"], "reserved")
    )
    scanned_df = scan_licenses(
        texts_table(spark, enumerate(text for _, text in rows)),
        build_notice_templates(spark),
    )
    assert_same_rows(scanned_df.select("doc_id", "licenses", "terms"), expected)


def test_rejects_template_shorter_than_shingle_size(spark):
    docs_df = texts_table(spark, [(1, "see WTFPL")])
    templates_df = create_small_table(spark, [("W", None, "wtfpl")], TEMPLATES_SCHEMA)
    with pytest.raises(ValueError, match="wtfpl"):
        scan_licenses(docs_df, templates_df)
    assert scan_licenses(
        docs_df, templates_df, search=NoticeSearch(shingle_words=1)
    ).first().licenses == ["W"]


def test_edge_case_rows(spark):
    fragmented_notice = f"GNU General Public {generate_text(1, 50)} General Public License {generate_text(2, 50)} Public License, version 3"
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, fragmented_notice),
        (None, "ALL RIGHTS\n * RESERVED"),
        (None, "nothing here"),
    ]
    rows += [
        (5, f"{generate_text(3, 200_000)} under the MIT License; CC BY-NC 4.0")
    ] + [(6, "CC0 1.0")] * 2
    blank_templates_df = create_small_table(
        spark, [("A", "reserved", None), ("B", "reserved", " - ")], TEMPLATES_SCHEMA
    )
    templates_df = with_clashing_columns(
        build_notice_templates(spark)
        .union(build_notice_templates(spark))
        .union(blank_templates_df)
    )
    scanned_df = scan_licenses(
        with_clashing_columns(texts_table(spark, rows)), templates_df
    )
    expected = [(doc_id, [], None, 0.0) for doc_id in (1, 2, 3, 4, None)] + [
        (6, ["CC0-1.0"], "public_domain", 1.0)
    ] * 2
    expected += [(None, ["LicenseRef-All-Rights-Reserved"], "reserved", 1.0)]
    expected += [(5, ["CC-BY-NC-4.0", "MIT"], "noncommercial", 1.0)]
    assert_same_rows(
        scanned_df.select("doc_id", "licenses", "terms", "containment"), expected
    )


def test_empty_tables(spark):
    assert (
        scan_licenses(texts_table(spark, []), build_notice_templates(spark)).collect()
        == []
    )
    scanned_df = scan_licenses(
        texts_table(spark, [(1, "All rights reserved")]),
        create_small_table(spark, [], TEMPLATES_SCHEMA),
    )
    assert scanned_df.first().licenses == []
