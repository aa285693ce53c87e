import random
import re

import pytest

from skymart.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from skymart.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words
from tests.rows import sort_nulls_first, collect_sorted_tuples

MIT = re.split(
    "[ /]", next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")
)
FILLER = generate_words(random.Random(5), 20_000)
NOTICES = {
    "verbatim": MIT,
    "at the end of a long text": FILLER + MIT,
    "reworded": [
        *MIT[:10],
        "whatsoever",
        "now",
        *MIT[10:25],
        *MIT[26:35],
        "utilise",
        *MIT[36:],
    ],
    "twice": MIT + FILLER[:100] + MIT,
    "half": MIT[: len(MIT) // 2],
    "reversed in parts": [word for i in range(45, -1, -5) for word in MIT[i : i + 5]],
    "scattered": [
        word for i in range(0, 50, 5) for word in MIT[i : i + 5] + FILLER[:9]
    ],
    "named": "Licensed under CC BY-NC 4.0 or the GNU General Public License, version 3.".split(),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    rows = list(enumerate(" ".join(words) for words in NOTICES.values()))
    return dict(
        zip(NOTICES, scan_licenses(documents(spark, rows)).orderBy("doc_id").collect())
    )


def brute_force_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (offset, phrase.label)
        for phrase in BASE_PHRASES
        for phrase_words in [phrase.text.encode().split()]
        for offset in range(len(words))
        if words[offset : offset + len(phrase_words)] == phrase_words
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    bounds = min(offsets, default=None), max(offsets, default=None)
    return doc_id, len(words), len(matches), *bounds, labels


def test_base_phrase_offsets_match_brute_force(spark):
    rng = random.Random(6)
    terms = [
        "CC",
        "by",
        "cc-BY",
        "General",
        "public",
        "public_license",
        "all rights",
        "reserved.",
        "Réserved",
        "cc by",
        "\n",
        "ccby",
        "K",
    ]
    texts = [" ".join(rng.choices(terms, k=rng.randint(0, 30))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "cc by " * 3000]),
        *EDGE_CASE_ROWS,
        *[(None, "cc by")] * 2,
    ]
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    actual = collect_sorted_tuples(scan_licenses(documents(spark, rows)), *columns)
    assert actual == sort_nulls_first(brute_force_license_matches(*row) for row in rows)


@pytest.mark.parametrize(
    ("case", "starts"),
    [
        ("verbatim", [0]),
        ("at the end of a long text", [len(FILLER)]),
        ("twice", [0, len(MIT) + 100]),
    ],
)
def test_returns_one_span_per_notice_occurrence(scanned, case, starts):
    spans = [tuple(span) for span in scanned[case].spans]
    assert spans == [(start, start + len(MIT), "mit", 1.0, False) for start in starts]


def test_merges_neighbouring_diagonals_to_match_reworded_notice(scanned):
    (span,) = scanned["reworded"].spans
    assert (span.first_word, span.end_word, span.label) == (0, len(MIT) + 1, "mit")
    assert scanned["reworded"].score == pytest.approx((len(MIT) - 2) / (len(MIT) + 1))


@pytest.mark.parametrize("case", ["half", "reversed in parts", "scattered"])
def test_ngram_overlap_alone_is_not_a_match(scanned, case):
    assert (scanned[case].labels, scanned[case].score) == ("", 0.0)


def test_license_name_matches_extend_base_labels(scanned):
    assert scanned["named"].base_labels == "cc-by,gpl"
    assert scanned["named"].labels == "cc-by,cc-by-nc,gpl,gpl-3.0"


def test_accepts_custom_templates_of_any_nonzero_length(spark):
    templates = [
        Template("one", "Copyleft"),
        Template("six", "do not copy do not copy"),
    ]
    docs_df = documents(spark, [(1, "copyleft: do not copy, do not copy, do not copy")])
    result_df = scan_licenses(docs_df, templates, further=(), gram_words=4)
    assert collect_sorted_tuples(result_df, "n_base", "last_word", "labels") == [
        (3, 4, "one,six")
    ]
    with pytest.raises(ValueError, match="word"):
        scan_licenses(docs_df, [Template("none", "...")])


def test_empty_input_returns_no_licenses(spark):
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
