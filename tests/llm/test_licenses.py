"""Tests for license scanning. The repositories and their notices are synthetic."""

import math
import random
import textwrap
from collections import Counter

import pytest
import regex

from cartwright.llm import license_matching as matching
from cartwright.llm.license_templates import FULL_TEXTS, LICENSE_TEXTS, TEMPLATES
from cartwright.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.comparing import rows_of
from tests.llm.corpora import collect_by_id, make_documents, prose


def make_source_files(spark, rows):
    return make_documents(
        spark, ((n, text, repo, path) for n, repo, path, text in rows), "repo", "path"
    )


def comment_out(text: str, marker: str) -> str:
    lines = ["Copyright (c) 2024 Example Widgets Ltd", *text.strip().splitlines()]
    return "".join(f"{marker} {line.strip()}\r\n" for line in lines)


class BruteForceScanner:
    """Reference scanner that compares every passage with every template, without pruning."""

    def __init__(self):
        self.wordings = [
            regex.findall(matching.TERM_PATTERN, self.normal(text))
            for _, text in TEMPLATES
        ]
        postings = [
            (term, name, len(text) <= matching.MAX_HEADER_CHARS)
            for (name, text), terms in zip(TEMPLATES, self.wordings)
            for term in set(terms)
        ]
        self.in_any = Counter(term for term, _ in {posting[:2] for posting in postings})
        self.in_headers = Counter(
            term for term, _ in {posting[:2] for posting in postings if posting[2]}
        )
        self.vectors = list(map(self.vector, self.wordings))
        self.wordings += [
            terms[2:]
            for terms in self.wordings
            if len(terms) > matching.MAX_NOTICE_TERMS
        ]
        self.openings = {
            (
                next(
                    tuple(terms[:n])
                    for n in range(2, 99)
                    if self.places(terms[:n], terms) == [0]
                ),
                len(terms),
            )
            for terms in self.wordings
        }

    def places(self, prefix, terms: list[str]) -> list[int]:
        starts = (i for i, term in enumerate(terms) if term == prefix[0])
        return [i for i in starts if terms[i : i + len(prefix)] == list(prefix)]

    def normal(self, text: str) -> str:
        noise_pattern = matching.NOISE_PATTERN.replace(r"\z", r"\Z")
        return regex.sub(noise_pattern, " ", text.lower().replace("licenc", "licens"))

    def vector(self, terms: list[str]) -> dict[str, float]:
        n_licenses, weights = len(dict(TEMPLATES)), {}
        for term, term_freq in Counter(terms).items():
            doc_freq = self.in_headers[term] or self.in_any[term] or 1
            weights[term] = (1 + math.log(term_freq)) * math.log(
                (n_licenses + 1) / doc_freq
            )
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def passages(self, text: str):
        text = self.normal(text)
        parts = [
            part
            for delimiter in matching.SPLIT_PATTERNS
            for part in regex.split(delimiter, text)
        ]
        for pattern in matching.COMMENT_BLOCK_PATTERNS:
            parts += [
                match[0]
                for match in regex.finditer(pattern.replace(r"\z", r"\Z"), text)
            ]
        yield from (regex.findall(matching.TERM_PATTERN, part) for part in set(parts))
        terms = regex.findall(matching.TERM_PATTERN, text)
        for prefix, length in self.openings:
            starts = self.places(prefix, terms)
            yield from (
                terms[i:j][:length] for i, j in zip(starts, [*starts[1:], None])
            )

    def scan(self, text: str, min_cosine: float) -> tuple:
        best_matches = []
        for passage_vector in map(self.vector, self.passages(text)):
            matches = []
            for template_index, vector in enumerate(self.vectors):
                products = [
                    passage_vector[term] * vector[term]
                    for term in passage_vector
                    if term in vector
                ]
                if (
                    len(products) >= matching.MIN_SHARED_TERMS
                    and round(sum(products), 9) >= min_cosine
                ):
                    name, _ = TEMPLATES[template_index]
                    matches.append(
                        (-round(sum(products), 9), name, template_index, len(products))
                    )
            best_matches += [
                (-n, cosine, name) for cosine, name, _, n in sorted(matches)[:1]
            ]
        _, cosine, name = min(best_matches, default=(0, None, None))
        return name, cosine and pytest.approx(-cosine)


@pytest.mark.parametrize("min_cosine", [0.4, 0.8])
def test_scan_matches_brute_force_on_corrupted_notices(spark, min_cosine):
    rng, texts = random.Random(1), []
    for n, template in enumerate(
        [*LICENSE_TEXTS.values()] * 8 + [text for _, text in TEMPLATES]
    ):
        if len(template) <= matching.MAX_HEADER_CHARS and "SPDX" not in template:
            # Deliberately corrupted text.
            weights = [rng.choice([2, 10, 50]), 1, 1, 1]
            words = [
                rng.choices([w, "", "kaka", f"{w}\n"], weights)[0]
                for w in template.split()
            ]
            separator = rng.choice([" ", ". ", "\n", "\n\n", '"""'])
            texts.append(separator.join([prose(n, 8), " ".join(words), prose(-n, 8)]))

    reference = BruteForceScanner()
    rows = [(n, "r", f"f{n}", text) for n, text in enumerate(texts)]
    expected = [(n, *reference.scan(text, min_cosine)) for n, text in enumerate(texts)]
    scanned = scan_licenses(make_source_files(spark, rows), min_cosine=min_cosine)
    assert rows_of(scanned, "doc_id", "license", "cosine") == expected
    assert (
        len(texts) / 3 < sum(name is not None for _, name, _ in expected) < len(texts)
    )


def test_lock_file_passages_are_smaller_than_input(spark):
    text = "".join(
        f'"p{n}": {{\n"version": "1.{n}",\n"license": "MIT"\n}},\n' for n in range(2000)
    )
    docs = make_documents(spark, [(1, text, "lock file")], "digest")
    passages = matching.TemplateIndex(spark, TEMPLATES, 0.8).passages(docs).collect()
    assert 0 < sum(len(" ".join(row.terms)) for row in passages) < len(text)


def test_scores_by_tf_idf_cosine_and_breaks_ties_by_identifier(spark):
    templates = [("B", "license beta"), ("A", "license alpha")]
    texts = ["alpha Licence new ALPHA", "beta alpha license", "Licence alpha ALPHA new"]
    files = make_source_files(
        spark, [(n, "r", "f", text) for n, text in enumerate(texts)]
    )
    scanned = scan_licenses(files, templates, min_cosine=0.1)
    common_idf = math.log(3 / 2)
    rare_idf = math.log(3)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(
        common_idf, repeated_tf * rare_idf, rare_idf
    ) * math.hypot(common_idf, rare_idf)
    cosine = (common_idf**2 + repeated_tf * rare_idf**2) / norm_product
    first, tied, verbatim = rows_of(scanned, "doc_id", "license", "cosine")
    assert first == (0, "A", pytest.approx(cosine)) and tied[1] == "A"
    assert verbatim == (2, "A", 1.0)


def test_detects_every_template_in_comments_and_ignores_incidental_mentions(spark):
    markers = ["#", "//", "--"]
    texts = [
        f"{comment_out(text, markers[n % 3])}run()"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    extra_cases = {
        f"/*\n{LICENSE_TEXTS['BSD-3-Clause']}\n*/ int x;": "BSD-3-Clause",
        f"{prose(1, 100_000)}\nDistributed under the MIT licence!": "MIT",
        "# note\n" * 50_000
        + "Copyright 2024 Example Ltd. All rights reserved.": (
            "LicenseRef-Proprietary"
        ),
        "My driving license ran out, so I asked for permission to renew it.": None,
        "A. Student\nMIT\nCambridge": None,
        "Released under MIT": "MIT",
        "Copyright 2024 Example Ltd, distributed under the BSD 3-Clause": "BSD-3-Clause",
        "Released under Apache 2.0": "Apache-2.0",
    }
    rows = [(n, "r", f"f{n}", text) for n, text in enumerate([*texts, *extra_cases])]
    detected = [
        name
        for _, name in rows_of(
            scan_licenses(make_source_files(spark, rows)), "doc_id", "license"
        )
    ]
    assert detected == [
        *(identifier for identifier, _ in TEMPLATES),
        *extra_cases.values(),
    ]


def test_inherits_license_from_nearest_directory_and_handles_edge_cases(spark):
    mit = LICENSE_TEXTS["MIT"]
    mpl = LICENSE_TEXTS["MPL-2.0"]
    cases = [
        ("r", "LICENSE", mit, ("MIT", "license_file", "LICENSE")),
        ("r", "main.py", "", ("MIT", "inherited", "LICENSE")),
        ("r", "lib/COPYING.txt", mpl, ("MPL-2.0", "license_file", "lib/COPYING.txt")),
        ("r", "lib/LICENSE", mit, ("MIT", "license_file", "lib/LICENSE")),
        ("r", "./lib//a/b/c.py", None, ("MPL-2.0", "inherited", "lib/COPYING.txt")),
        ("r", "lib/COPYING", None, (UNKNOWN_LICENSE, "license_file", "lib/COPYING")),
        (
            "r",
            "lib/a/own.py",
            "# SPDX-License-Identifier: ISC",
            ("ISC", "header", "lib/a/own.py"),
        ),
        ("r", "library/x.py", "x", ("MIT", "inherited", "LICENSE")),
        ("other", "lib/x.py", "x", (None, None, None)),
        ("r", None, "x", (None, None, None)),
        (None, "LICENSE", mit, ("MIT", "license_file", "LICENSE")),
        (None, "x.py", "x", (None, None, None)),
        (None, None, "All rights reserved", ("LicenseRef-Proprietary", "header", None)),
    ]
    rows = [(n, *case[:3]) for n, case in enumerate(cases)]
    scanned = scan_licenses(
        make_source_files(spark, [rows[0], *rows, (None, "r", "x", "x")])
    )
    expected = [(n, *case[3]) for n, case in enumerate(cases)]
    assert rows_of(scanned, "doc_id", "license", "origin", "stated_in") == [
        expected[0],
        *expected,
    ]


def test_declared_license_takes_precedence_over_inherited_license(spark):
    referring_header = """// Copyright 2024 The Widget Authors. All rights reserved.
        // Use of this source code is governed by a BSD-style
        // license that can be found in the LICENSE file."""
    tag = "SPDX-License-Identifier:"
    cases = [
        ("LICENSE", LICENSE_TEXTS["BSD-3-Clause"], "BSD-3-Clause"),
        (
            "vendor/LICENSE",
            "You may not copy, distribute or train on this software",
            UNKNOWN_LICENSE,
        ),
        ("vendor/deep/x.c", "int x;", UNKNOWN_LICENSE),
        ("tools/license.py", "import os", "BSD-3-Clause"),
        ("a.java", f"/* {tag} EPL-2.0*/", "EPL-2.0"),
        ("b.rs", f"// {tag} MIT OR Apache-2.0\nor else", "MIT OR Apache-2.0"),
        (
            "c.html",
            f"<!-- {tag} Zlib-->{tag} GPL-2.0+ OR MIT",
            "Zlib AND (GPL-2.0+ OR MIT)",
        ),
        ("d.go", referring_header, "BSD-3-Clause"),
        ("e.go", referring_header.splitlines()[0], "LicenseRef-Proprietary"),
    ]
    license_files = {
        "COPYING.LIB": "LGPL-2.1",
        "LICENSE.APACHE": "Apache-2.0",
        "license-2.0.md": "MPL-2.0",
    }
    for n, (name, license) in enumerate(
        {**license_files, "LICENSE-2.0.txt": "Apache-2.0"}.items()
    ):
        cases += [
            (f"{n}/{name}", FULL_TEXTS[license], license),
            (f"{n}/x.c", "int x;", license),
        ]
    scanned = scan_licenses(
        make_source_files(spark, [(n, "r", *case[:2]) for n, case in enumerate(cases)])
    )
    assert rows_of(scanned, "path", "license") == sorted(
        (path, name) for path, _, name in cases
    )


def test_full_text_licenses_are_detected_and_inherited(spark):
    gpl = FULL_TEXTS["GPL-3.0"]
    terms_end = "END OF TERMS AND CONDITIONS"
    cases = [
        *FULL_TEXTS.items(),
        *((name, text.partition(terms_end)[0]) for name, text in FULL_TEXTS.items()),
        ("LGPL-3.0", f"{gpl}\n{FULL_TEXTS['LGPL-3.0']}"),
    ]
    rows = []
    for n, (_, text) in enumerate(cases):
        rows += [
            (3 * n, f"r{n}", "LICENSE", LICENSE_TEXTS["MIT"]),
            (
                3 * n + 1,
                f"r{n}",
                "lib/COPYING",
                f"Widget toolkit, by Example Ltd\n\n{text}",
            ),
            (3 * n + 2, f"r{n}", "lib/a/b.c", "int x;"),
        ]
    scanned = collect_by_id(scan_licenses(make_source_files(spark, rows)))
    nested_files = [scanned[3 * n + 2] for n in range(len(cases))]
    assert [row.license for row in nested_files] == [name for name, _ in cases]
    assert all(
        row.stated_in == "lib/COPYING" and row.cosine > 0.85 for row in nested_files
    )


def test_detects_embedded_notices_without_comment_markers(spark):
    filler = textwrap.fill(prose(2, 400), 70)
    cases = [
        ("MIT", f"{prose(3, 9)}. Released under the MIT License. {prose(4, 30)}"),
        ("MIT", f"{prose(3, 9)} Released under the MIT License."),
        (
            "GPL-2.0",
            f"{filler}\nlicensed under the GNU General\nPublic License v2\n{filler}",
        ),
        ("MPL-2.0", f"{filler}\n{FULL_TEXTS['MPL-2.0']}\n{filler}"),
        ("LGPL-2.1", f"{filler}\n{FULL_TEXTS['LGPL-2.1']}\n{filler}"),
        (
            None,
            f"{filler}\nMy driving license ran out. I asked for\npermission to renew it.",
        ),
    ]
    for name, text in LICENSE_TEXTS.items():
        wrapped = textwrap.fill(" ".join(text.split()), 60)
        cases += [
            (name, f'import os\n"""{wrapped}"""\nrun()'),
            (name, f"{filler}\n{wrapped}\n{filler}"),
            (name, "\r\n\r\n".join([filler, *wrapped.split(". "), filler])),
        ]
    scanned = scan_licenses(
        make_source_files(
            spark, [(n, "r", f"f{n}", t) for n, (_, t) in enumerate(cases)]
        )
    )
    assert [name for _, name in rows_of(scanned, "doc_id", "license")] == [
        n for n, _ in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_by_id(scan_licenses(make_source_files(spark, []))) == {}
