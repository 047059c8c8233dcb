import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, random_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows, explain_plan, collect_rows
from vigia.llm.batches import Words
from vigia.llm.licenses import drop_licensed, scan_licenses
from vigia.llm.plain_sql import LICENSE_NAME_PLACES
from vigia.llm.queries import license_findings
from vigia.llm.token_automata import TokenAutomaton

# The copyright holder is fictional.
ISC_TEXT = """Copyright (c) 2031 Example Widgets Ltd.
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
 * INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
 * SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
 * PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
 * WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Maps template markup to the equivalent regex over single-letter words.
EQUIVALENT_REGEXES = {
    "a b [c [a]] b": "ab(ca?)?b",
    "(a a | b c) <gap:3> (c | a b)": "(aa|bc).{1,3}(c|ab)",
    "[c c] a b [<tail:2>]": "(cc)?ab.{0,2}",
}


def scan(spark, *texts):
    return (
        scan_licenses(with_clashing_columns(documents(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )


@settings(deadline=None)
@given(st.lists(st.text("abcx", max_size=14), max_size=4))
def test_automaton_matches_equivalent_regex(texts):
    expected, offset = [], 0
    for text in texts:
        for start in range(len(text)):
            for template_id, pattern in enumerate(EQUIVALENT_REGEXES.values()):
                ends = [
                    end
                    for end in range(start, len(text) + 1)
                    if re.fullmatch(pattern, text[start:end])
                ]
                expected += [
                    [offset + start, offset + end, template_id] for end in ends[-1:]
                ]
        offset += len(text)
    batch = Words.of(pa.array([" ".join(text) for text in texts], pa.string()))
    assert TokenAutomaton(list(EQUIVALENT_REGEXES)).matches(batch).tolist() == expected


@pytest.mark.parametrize(
    "markup", ["a b [c", "a b c)", "a b (c]", "a", "<any:2> a b", "a [b]", "a b | c d"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_query_matches_reference_sql(spark, medium_dir):
    findings = license_findings(spark, medium_dir)
    assert_same_rows(
        collect_rows(findings.drop("labels", "score")),
        run_sql(LICENSE_NAME_PLACES, medium_dir),
    )
    for row in findings.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_only_optional_and_replaceable_text_may_differ(spark):
    matching = [
        ISC_TEXT,
        ISC_TEXT.replace("and/or", "and"),
        ISC_TEXT.partition("\n")[2],
        ISC_TEXT.lower(),
    ]
    non_matching = [
        ISC_TEXT.replace("with or without", "without"),
        ISC_TEXT.replace("any purpose", "any good purpose"),
    ]
    rows = scan(spark, *matching, *non_matching, ISC_TEXT[:-10])
    assert [(row.labels, row.score) for row in rows] == [(["isc"], 1.0)] * 4 + [
        ([], 0.0)
    ] * 3
    assert rows[0].matches == [("isc", "text", 0, rows[0].n_words)]


def test_notices_produce_versioned_labels(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "Released under GPLv2": ["gpl-2.0"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc-4.0",
        ],
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": [
            "cc-by-nc-sa-3.0"
        ],
        "We submit licenses and a permit license.": [],
    }
    assert [row.labels for row in scan(spark, *notices)] == list(notices.values())


def test_edge_case_rows(spark):
    long_text = random_text(1, 10**6) + " MIT License"
    rows = scan(
        spark,
        None,
        "",
        "ends with mit",
        "license starts",
        "MIT license; mit\nLICENSE",
        long_text,
    )
    assert [[match.start for match in row.matches] for row in rows] == [
        [],
        [],
        [],
        [],
        [0, 2],
        [10**6],
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, "MIT License"), (1, "free"), (1, "free"), (2, None)])
    )
    assert drop_licensed(docs_df, ["mit"]).collect() == docs_df.collect()[1:]
    assert "Exchange" not in explain_plan(scan_licenses(docs_df))
    assert scan(spark) == []
