import random

import pytest

from skymart.llm.repeated_passages import (
    PARAGRAPHS,
    PassageSettings,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    reference_tokenize,
)
from tests.rows import sort_nulls_first, collect_sorted_tuples

EVERY_LINE = PassageSettings(min_words=1, sure_words=None)


def clean_documents(spark, rows, settings=PassageSettings()) -> dict:
    cleaned_rows = remove_repeated_passages(documents(spark, rows), settings).collect()
    return {row.doc_id: row for row in cleaned_rows}


def test_removes_duplicate_lines_ignoring_case_and_punctuation(spark):
    rng = random.Random(11)
    line_pool = [" ".join(generate_words(rng, rng.randint(1, 8))) for _ in range(150)]
    formatters = [
        str,
        str.upper,
        "  «{}»!".format,
        lambda line: line.replace(" ", ",\t"),
    ]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 7))
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        deduplicated_text = ""
        for line in text.splitlines(keepends=True):
            deduplicated_text += "" if tuple(reference_tokenize(line)) in seen else line
            seen.add(tuple(reference_tokenize(line)))
        expected.append(deduplicated_text)
    result = clean_documents(spark, list(enumerate(texts))[::-1], EVERY_LINE)
    assert [result[doc_id].text for doc_id in range(len(texts))] == expected


def test_paragraphs_match_regardless_of_line_wrapping(spark):
    rows = [(1, "one two\nthree\n\nfour"), (2, "é\n \none\ntwo three\n\nthree")]
    result = clean_documents(
        spark, rows, PassageSettings(PARAGRAPHS, min_words=1, sure_words=None)
    )
    assert [result[1].text, result[2].text] == [rows[0][1], "é\n \nthree"]
    assert [tuple(passage) for passage in result[2].removed] == [(4, 19, 3, 1, 0)]


def test_detects_fifty_word_duplicates_within_a_line(spark):
    rng = random.Random(12)
    passages = [generate_words(rng, 50) for _ in range(30)]
    texts = [
        " ".join(
            generate_words(rng, rng.randint(0, 80))
            + passage
            + generate_words(rng, rng.randint(0, 80))
        )
        for passage in passages * 3
    ]
    texts.append(" ".join(generate_words(rng, 50_000) + passages[0]))
    result = clean_documents(spark, list(enumerate(texts)))
    for doc_id, text in enumerate(texts):
        if doc_id < len(passages):
            assert (result[doc_id].text, result[doc_id].removed) == (text, [])
            continue
        (removal,) = result[doc_id].removed
        assert result[doc_id].text == text[: removal.start] + text[removal.end :]
        assert result[doc_id].n_chars == len(result[doc_id].text)
        # If the preceding word happens to match too, the third copy's source can be the second copy.
        assert removal.source_doc_id in range(
            doc_id % len(passages), doc_id, len(passages)
        )
        removed_words = reference_tokenize(text[removal.start : removal.end])
        assert (
            removed_words[:35]
            == reference_tokenize(texts[removal.source_doc_id][removal.source_start :])[
                :35
            ]
        )
        assert len(removed_words) == removal.words >= 35
        assert " ".join(removed_words[2:-2]) in " ".join(
            passages[doc_id % len(passages)]
        )


def test_removes_full_span_of_duplicates_within_a_line(spark):
    rng = random.Random(14)
    source_words = generate_words(rng, 1500)
    texts = [["echo"] * 90, generate_words(rng, 7) * 12, generate_words(rng, 36) * 2]
    for length in [*range(30, 70), 120, 400] * 3:
        start = rng.randrange(len(source_words) - length)
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 1, 9, 60])) for _ in range(2)
        )
        texts.append(prefix + source_words[start : start + length] + suffix)
    texts.insert(40, source_words)
    seen, expected = set(), []
    for words in texts:
        removed_indices = set()
        for start in range(len(words) - 34):
            shingle = tuple(words[start : start + 35])
            removed_indices.update(range(start, start + 35) if shingle in seen else ())
            seen.add(shingle)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    result = clean_documents(spark, enumerate(map(" ".join, texts)))
    assert [result[doc_id].text.split() for doc_id in range(len(texts))] == expected


def test_keeps_short_duplicates_unless_they_form_a_passage(spark):
    rng = random.Random(13)
    lines = [" ".join(generate_words(rng, 10)) + "\n" for _ in range(8)]
    original = "".join(lines[:4])
    partial_copy = "".join(lines[:3])
    unrelated = "".join(lines[4:])
    result = clean_documents(
        spark,
        [
            (1, original),
            (2, partial_copy + "new\n" + lines[3]),
            (3, original),
            (4, unrelated * 2),
        ],
    )
    assert [result[doc_id].text for doc_id in (2, 3, 4)] == [
        partial_copy + "new\n" + lines[3],
        "",
        unrelated,
    ]


def test_removes_short_duplicate_spanning_entire_document(spark):
    texts = [
        "one two\nthree",
        "one two\nthree",
        "Three!\nOne, two.",
        "three\nfour",
        "five\nthree",
    ]
    result = clean_documents(spark, enumerate(texts))
    assert [result[doc_id].text for doc_id in range(5)] == [
        texts[0],
        "",
        "",
        *texts[3:],
    ]
    assert [tuple(passage) for passage in result[1].removed] == [(0, 13, 3, 0, 0)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    result_df = remove_repeated_passages(
        documents(spark, EDGE_CASE_ROWS), EVERY_LINE, listed_as=None
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert set(CONFLICTING_COLUMNS) <= set(result_df.columns)
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_null_id_ranks_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "a b"), (7, "a b\nc"), (7, "a b\nc"), (8, "c\nd"), (8, "c\nd")]
    result_df = remove_repeated_passages(documents(spark, rows), EVERY_LINE)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_nulls_first(
        [(None, ""), *rows[1:3], (8, "d"), (8, "d")]
    )


def test_rejects_sure_words_below_min_words():
    with pytest.raises(ValueError):
        PassageSettings(min_words=60)
