import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tickloom.llm import frames, line_dedup, similarity_join


def brute_force_line_dedup(rows, threshold=Fraction(4, 5), width=5):
    """Deduplicate lines by checking each line's Jaccard similarity against every earlier line."""
    seen_lines = []
    for doc_id, text in sorted(corpus.drop_null_ids(rows)):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            if words := re.findall(line_dedup.WORD_PATTERN, line):
                shingles = {
                    tuple(words[i : i + width])
                    for i in range(max(len(words) - width + 1, 1))
                }
                matches = (
                    (overlap := len(shingles & other_shingles))
                    and overlap >= threshold * len(shingles | other_shingles)
                    for line_key, other_shingles in seen_lines
                    if line_key < (doc_id, line_number)
                )
                removed += [line_number] * any(matches)
                seen_lines.append(((doc_id, line_number), shingles))
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(lines), removed


def test_edge_case_rows_match_brute_force(spark):
    boundary_words = [f"w{n}" for n in range(14)]
    rows = [
        (doc_id, text and text.replace("\n", " ", 3500))
        for doc_id, text in corpus.awkward()
    ]
    # Sharing 8 of 10 shingles exactly meets the similarity threshold; 7 of 10 does not.
    rows += [
        (40, " ".join(boundary_words)),
        (41, " ".join(boundary_words[2:]) + "\n\n \none\t"),
        (42, " ".join(boundary_words[:11])),
    ]
    result = line_dedup.remove_similar_lines(corpus.documents(spark, rows)).collect()
    assert sorted(map(tuple, result)) == sorted(brute_force_line_dedup(rows))
    assert {row.doc_id: row.removed_lines for row in result if row.doc_id >= 40} == {
        40: [],
        41: [0, 3],
        42: [],
    }


@pytest.mark.parametrize(
    ("threshold", "width", "alphabet"),
    [(Fraction(4, 5), 5, 500), (Fraction(3, 5), 1, 40)],
)
def test_near_duplicate_lines_match_brute_force(spark, threshold, width, alphabet):
    rng = random.Random(width)
    base_lines = [
        [f"w{rng.randrange(alphabet)}" for _ in range(size)]
        for size in (3, 12, 30, 60, 90)
    ]

    def make_variant():
        words = rng.choice(base_lines)[rng.randrange(3) :]
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(alphabet)}"
        return " ".join(words)

    rows = [
        (doc_id, "\n".join(make_variant() for _ in range(4)))
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    result = line_dedup.remove_similar_lines(
        corpus.documents(spark, rows), float(threshold), width
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_line_dedup(rows, threshold, width)
    )


def test_handles_repeated_shingles_duplicate_rows_and_prefix_filter_boundary(spark):
    base_words = [f"w{n}" for n in range(44)]
    # 40 of 50 shingles are shared and the other 10 are the rarest, so the prefix contains just one shared token.
    lines = [base_words, [f"much-longer-{n}" for n in range(10)] + base_words]
    lines += [["la"] * 30, ["la"] * 7, ["a", "b"] * 20, ["b", "a"] * 4]
    lines += [["x" * 300, *"cdefghijklmn"], [*"cdefghijklmn"]]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    result = line_dedup.remove_similar_lines(
        corpus.documents(spark, rows + rows[:2])
    ).collect()
    assert sorted(map(tuple, result)) == sorted(brute_force_line_dedup(rows + rows[:2]))
    assert {row.doc_id for row in result if row.removed_lines} == {1, 3, 5, 7}


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        similarity_join, "_hashed", lambda word, *rest: F.xxhash64(F.length(word))
    )
    rows = [(1, "a b c d e"), (2, "v w x y z"), (3, "a b c d e")]
    result = line_dedup.remove_similar_lines(corpus.documents(spark, rows))
    assert sorted(map(tuple, result.collect())) == sorted(brute_force_line_dedup(rows))


def test_frequent_tokens_are_processed_in_multiple_passes_and_blocks(
    spark, monkeypatch
):
    for name, value in {"GROWTH": 8, "BLOCK_HOLDERS": 16, "COMMON_TOKENS": 5}.items():
        monkeypatch.setattr(similarity_join, name, value)
    verify_calls = []
    original_verify = similarity_join._verified
    monkeypatch.setattr(
        similarity_join,
        "_verified",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(4, 14))))
        for doc_id in range(400)
    ]
    result = line_dedup.remove_similar_lines(
        corpus.documents(spark, rows), shingle_words=1
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_line_dedup(rows, width=1)
    )
    assert len(verify_calls) == 4


def test_prefix_index_uses_exact_token_frequencies(spark):
    lines = [
        (0, "only rare rare usual common"),
        (1, "rare usual common"),
        (2, "usual usual common common common"),
    ]
    similarity = similarity_join.JaccardThreshold(Fraction(1, 2), 1)
    index_df = similarity_join.build_prefix_index(
        spark.createDataFrame(lines, "id long, line string"), similarity, None
    )
    actual = sorted(
        map(tuple, index_df.select("id", "size", "position", "count").collect())
    )
    assert actual == [
        (0, 4, 1, 3),
        (0, 4, 2, 4),
        (1, 3, 0, 3),
        (1, 3, 1, 4),
        (2, 2, 0, 4),
        (2, 2, 1, 5),
    ]


def test_rows_with_same_id_keep_line_number_if_either_row_keeps_it(spark):
    rows = [(1, "old"), (2, "old\nold"), (2, "new\nold")]
    result = line_dedup.remove_similar_lines(corpus.documents(spark, rows))
    assert sorted(map(tuple, result.collect())) == [
        (1, "old", 1, []),
        (2, "new", 2, [1]),
        (2, "old", 2, [1]),
    ]


def test_handles_empty_input_and_plans_have_no_python_udfs(spark, monkeypatch):
    stored_dfs, original_store = [], frames.store
    monkeypatch.setattr(
        frames,
        "store",
        lambda df, scratch: stored_dfs.append(df) or original_store(df, scratch),
    )
    result = line_dedup.remove_similar_lines(corpus.documents(spark, []))
    plans = [df._jdf.queryExecution().toString() for df in (*stored_dfs, result)]
    assert (
        result.collect() == []
        and len(plans) > 5
        and not re.search("Python|Arrow", " ".join(plans))
    )
