import random
from itertools import combinations, pairwise

import pytest

from clickloom.llm import jobs
from clickloom.llm import license_templates as wordings
from clickloom.llm.licenses import Scanner, _words, scan_licenses
from clickloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import replace_random_words, generate_prose
from tests.support import collect_sorted_rows

SCANNER = Scanner(wordings.standard_templates(), 0.8)


def detect_licenses(text):
    return [
        match.license
        for match in SCANNER.scan(
            f"{generate_prose(1, 50)} {text} {generate_prose(2, 50)}"
        )
    ]


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        pairs = list(enumerate(rng.sample(range(20), rng.randint(0, 8))))
        subsequences = (
            seq for size in range(len(pairs) + 1) for seq in combinations(pairs, size)
        )
        increasing = [
            list(seq)
            for seq in subsequences
            if all(a[1] < b[1] for a, b in pairwise(seq))
        ]
        assert longest_increasing_subsequence(pairs) in increasing and len(
            longest_increasing_subsequence(pairs)
        ) == len(increasing[-1])


def test_align_pairs_equal_words_in_order():
    rng = random.Random(1)
    for _ in range(300):
        text, template = (
            rng.choices("abcdefghij", k=rng.randint(0, 25)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


def test_aligns_words_unique_only_within_a_gap():
    assert align(
        "x the y ANCHOR z the w".split(), "a the b ANCHOR c the d".split()
    ) == [(1, 1), (3, 3), (5, 5)]


def test_each_template_is_detected_as_its_own_license():
    for template in wordings.standard_templates():
        assert detect_licenses(template.text) == [template.license], template.text


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "\n".join(
                f" * {line}"
                for line in wordings.MIT_GRANT.upper()
                .replace("SELL", "rent")
                .split(",")
            ),
            ["MIT"],
        ),
        (
            wordings.BSD_TWO_CLAUSES
            + wordings.BSD_THIRD_CLAUSE.replace("copyright holder", "Acme"),
            ["BSD-3-Clause"],
        ),
        (wordings.MIT_GRANT * 2, ["MIT", "MIT"]),
        ("All rights reserved. All rights reserved.", ["All-Rights-Reserved"] * 2),
        (
            "Released under the MIT licence. Licensed under the Apache License, Version 2.0.",
            ["MIT", "Apache-2.0"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (
            "Licensed under the GNU Lesser General Public License, version 3",
            ["LGPL-3.0"],
        ),
        (wordings.MIT_GRANT[150:400], []),
        ("Released under the Acme License, mit Dank.", []),
        (
            "All seats are reserved; rights vary. The Apache ran version 2.0 under the table.",
            [],
        ),
    ],
)
def test_handles_edited_repeated_and_lookalike_notices(text, expected):
    assert detect_licenses(text) == expected


@pytest.mark.parametrize(
    "name, text",
    [
        ("MIT", wordings.MIT_GRANT),
        ("ISC", wordings.ISC_GRANT),
        ("BSD-2-Clause", wordings.BSD_TWO_CLAUSES),
        ("BSD-3-Clause", wordings.BSD_TWO_CLAUSES + wordings.BSD_THIRD_CLAUSE),
    ],
)
def test_detects_license_after_any_single_word_substitution(name, text):
    # These corrupted license texts are synthetic test data.
    words = text.split()
    for i, word in enumerate(words):
        assert detect_licenses(" ".join([*words[:i], "smudge", *words[i + 1 :]])) == [
            name
        ], word


def test_keyword_spelling_variants_pass_prefilter(documents):
    # These altered license texts are synthetic test data.
    texts = [
        wordings.MIT_GRANT.replace("sublicense", word)
        for word in ("sub-license", "sub license", "sublicence")
    ]
    texts += [
        wordings.GNU_HEADER.format("", version).replace("GNU", "G.N.U.")
        for version in ("3", "9")
    ]
    result_df = scan_licenses(documents(texts)).select("doc_id", "license")
    assert collect_sorted_rows(result_df) == list(
        enumerate(["MIT", "MIT", "MIT", "GPL-3.0", None])
    )


def test_reports_strictest_license_and_code_point_offsets(documents):
    text = f"😀 Released under the MIT License.\n{generate_prose(0, 40_000)}\nAll rights reserved."
    (row,) = scan_licenses(documents([text])).collect()
    assert (row.license, row.category, row.coverage) == (
        "All-Rights-Reserved",
        "proprietary",
        1.0,
    )
    matched_texts = [text[match.start : match.end] for match in row.license_matches]
    assert matched_texts == ["Released under the MIT License", "All rights reserved"]


@pytest.mark.parametrize(
    "template",
    [entry.template for entry in SCANNER.long_ones],
    ids=lambda template: template.license,
)
def test_edited_full_text_coverage_matches_direct_alignment(template):
    # This corrupted license text is synthetic test data.
    text = replace_random_words(template.text, len(template.text.split()) // 12, seed=0)
    template_words = _words(template.text)
    (match,) = SCANNER.scan(text)
    assert match.license == template.license and match.end - match.start > 0.97 * len(
        text
    )
    assert match.coverage == pytest.approx(
        len(align(_words(text), template_words)) / len(template_words), abs=0.005
    )


def test_license_overrides_adjacent_copyright_lines(documents):
    copyright_lines = "".join(
        f"Copyright (c) 20{year} The Regents of Example. All rights reserved.\n"
        for year in range(10, 30)
    )
    bsd_text = (
        wordings.BSD_TWO_CLAUSES + wordings.BSD_THIRD_CLAUSE + wordings.BSD_DISCLAIMER
    )
    licenses = [
        ("BSD-3-Clause", bsd_text.replace("COPYRIGHT HOLDER", "REGENT")),
        ("Apache-2.0", wordings.APACHE_HEADER),
    ]
    licenses += [
        (name, wordings.whole_text(name))
        for names in wordings.FULL_TEXT_LICENSES.values()
        for name in names
    ]
    result_df = scan_licenses(
        documents(
            [header + text for _, text in licenses for header in ("", copyright_lines)]
        )
    )
    assert [
        name for _, name in collect_sorted_rows(result_df.select("doc_id", "license"))
    ] == [n for n, _ in licenses for _ in "12"]


def test_detects_concatenated_full_texts_separately():
    names = ["LGPL-3.0", "GPL-3.0", "LGPL-2.1", "LGPL-2.0", "LGPL-2.0"]
    assert detect_licenses("".join(map(wordings.whole_text, names))) == names


def test_custom_templates_and_thresholds(documents):
    custom_templates = [
        wordings.Template("House", "proprietary", "acme", "For use within Acme only")
    ]
    docs = documents(["for use at acme only", "All rights reserved"])
    assert collect_sorted_rows(
        scan_licenses(docs, custom_templates).select("license", "coverage")
    ) == [(None, 0.0), ("House", 0.8)]
    with pytest.raises(ValueError):
        scan_licenses(
            docs,
            [
                wordings.Template(
                    "House", "proprietary", "absent", "For use within Acme only"
                )
            ],
        )


def test_edge_case_rows_have_no_license(odd, documents):
    result_df = scan_licenses(odd).select(
        "license", "category", "coverage", "license_matches", "row"
    )
    assert (
        collect_sorted_rows(result_df) == [(None, None, 0.0, [], "mine")] * odd.count()
    )
    assert scan_licenses(documents([])).collect() == []


def test_job_detects_all_notices_in_sample(spark, sample):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.scan_document_licenses(spark, sample).collect()
    for row in rows:
        detected, text = {match.license for match in row.license_matches}, texts[
            row.doc_id
        ]
        assert detected >= {name for notice, name in notices.items() if notice in text}
        assert not detected or "licens" in text.lower() or "reserved" in text.lower()
    assert {row.license for row in rows} == {None, *notices.values()}
