import random
from fractions import Fraction

import pytest

from skymart.llm.line_index import LineSettings
from skymart.llm.repeated_lines import remove_repeated_lines
from tests.ahead import run_cases_in_background
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_words,
    reference_tokenize,
)
from tests.rows import sort_nulls_first, collect_sorted_tuples

SETTINGS = {
    "usual": LineSettings(),
    "loose": LineSettings(threshold=0.5),
    "equal sets only": LineSettings(threshold=1.0),
    "hot words": LineSettings(hot_word_count=3, first_lines=1),
    "crowds": LineSettings(crowd=1, first_lines=1),
}


def make_texts() -> list[str]:
    rng = random.Random(14)
    lines = [generate_words(rng, rng.randint(0, 7), vocabulary=12) for _ in range(250)]
    for size in (4, 5, 9, 10, 18, 45, 90, 130, 400, 900):
        base = [f"size{size}word{i}" for i in range(size)]
        # Replacing 1/9 or dropping 1/5 of the words puts the similarity at the default threshold.
        for offset in (-1, 0, 1):
            lines.append(replace_random_words(rng, base, max(size // 9 + offset, 0)))
            lines.append(rng.sample(base, size - max(size // 5 + offset, 0)))
        lines += [base, base[::-1] * 2]
    template = generate_words(rng, 40)
    lines += [
        replace_random_words(rng, template, rng.randint(0, 4)) for _ in range(120)
    ]
    lines += [generate_words(rng, rng.randint(10, 300)) for _ in range(100)] + [
        generate_words(rng, 30_000)
    ]
    lines += rng.choices(lines, k=60)
    rng.shuffle(lines)
    line_texts = [rng.choice([" ", ", ", " - "]).join(words) for words in lines]
    return [
        "\n".join(line_texts[start : start + 6])
        for start in range(0, len(line_texts), 6)
    ]


TEXTS = make_texts()
LINE_WORD_SETS = {
    (doc_id, line_number): set(reference_tokenize(line))
    for doc_id, text in enumerate(TEXTS)
    for line_number, line in enumerate(text.split("\n"))
}


def similarity(left_key: tuple, right_key: tuple) -> Fraction:
    overlap = len(LINE_WORD_SETS[left_key] & LINE_WORD_SETS[right_key])
    return Fraction(
        overlap,
        len(LINE_WORD_SETS[left_key]) + len(LINE_WORD_SETS[right_key]) - overlap or 1,
    )


@pytest.fixture(scope="module")
def cleaned(request, spark):
    def run(name: str) -> list:
        docs_df = documents(spark, list(enumerate(TEXTS))[::-1])
        return remove_repeated_lines(docs_df, SETTINGS[name]).collect()

    yield from run_cases_in_background(request, run)


@pytest.fixture(scope="module")
def best_earlier() -> dict[tuple, Fraction]:
    line_keys = list(LINE_WORD_SETS)
    return {
        line_key: max(
            (similarity(line_key, earlier_key) for earlier_key in line_keys[:n]),
            default=0,
        )
        for n, line_key in enumerate(line_keys)
    }


@pytest.mark.parametrize("name", SETTINGS)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    cleaned, best_earlier, name
):
    threshold = Fraction(str(SETTINGS[name].threshold))
    assert threshold in best_earlier.values()
    rows = cleaned(name=name)
    assert len(rows) == len(TEXTS)
    for row in rows:
        lines = TEXTS[row.doc_id].split("\n")
        expected_removed = [
            n for n in range(len(lines)) if best_earlier[row.doc_id, n] >= threshold
        ]
        assert [removal.line for removal in row.removed] == expected_removed
        assert row.text == "\n".join(
            line for n, line in enumerate(lines) if n not in expected_removed
        )
        assert row.n_chars == len(row.text)
        for removal in row.removed:
            line_key = (row.doc_id, removal.line)
            source_key = (removal.source_doc_id, removal.source_line)
            assert (
                source_key < line_key and similarity(line_key, source_key) >= threshold
            )
            assert removal.similarity == pytest.approx(
                float(similarity(line_key, source_key))
            )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9008, "---\n\n---\n")])
    result_df = remove_repeated_lines(docs_df, listed_as=None)
    assert result_df.columns == docs_df.columns and collect_sorted_tuples(
        result_df
    ) == collect_sorted_tuples(docs_df)


def test_null_id_ranks_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "B, a"),
        (7, "a b\nc"),
        (7, "a b\nc"),
        (8, "c\nd\nd"),
        (8, "c\nd\nd"),
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_nulls_first(
        [(None, ""), *rows[1:3], (8, "d"), (8, "d")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_lines(documents(spark, []))) == []
