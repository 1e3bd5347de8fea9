from __future__ import annotations

from pyspark.sql import functions as F

from tablegate.llm import line_dedup
from tests.llm.conftest import prose


def within_one_word(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_dropped_lines_equal_a_comparison_with_all_earlier_lines(spark):
    line = prose(1, 10).split()
    lines = [" ".join(line), " ".join(line[1:]), " ".join([*line, "more"]), " ".join([*line[:4], "other", *line[5:]]),
             " ".join([*line[:4], "other", *line[5:9], "second"]), " ".join(reversed(line)), "too short", prose(2, 3000),
             prose(2, 3000) + " x", " ".join(line[:5] + ["in"] + line[5:]), " ".join(["x"] * 9), " ".join(["x"] * 10), ""]
    docs = [(k, "\n".join([own, lines[(k * 5) % len(lines)], prose(50 + k, 9)])) for k, own in enumerate(lines)]
    earlier, want = [], {}
    for doc_id, text in docs:
        for k, own in enumerate(text.split("\n")):
            words = own.split(" ")
            if words in earlier or len(words) >= 8 and any(len(other) >= 8 and within_one_word(words, other) for other in earlier):
                want[doc_id, k] = words not in earlier
            if own:
                earlier.append(words)
    found = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"]): r["edited"] for r in found} == want


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    docs = [(1, "All rights reserved.\n\n \t\nAll rights kept."), (2, "new\n\n \t\nAll rights reserved."), (3, "All rights reserved.")]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [docs[0], (2, "new\n\n \t")]


def test_odd_rows_keep_their_columns_and_lose_only_repeated_lines(odd, odd_rows, empty):
    left = line_dedup.without_repeated_lines(odd)
    assert left.columns == odd.columns
    texts = {(r["doc_id"], r["text"]) for r in left.collect()}
    assert (9, odd_rows[-1][1].split("\n")[0] + "\n\n") in texts
    assert 2 not in {doc_id for doc_id, _ in texts}  # nothing of it was new
    assert {row for row in odd_rows if row[0] not in (2, 9)} == {row for row in texts if row[0] != 9}
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_what_is_left_of_a_near_copy_goes_with_it(spark):
    lines = [prose(k, 12) for k in range(30)]
    near = "\n".join([*lines[:20], prose(99, 12), *lines[21:]])
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, near), (3, f"{lines[3]}\n{prose(98, 12)}")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs, 0.2).collect()}
    assert left == {1: "\n".join(lines), 3: prose(98, 12)}
    assert {r["doc_id"] for r in line_dedup.without_repeated_lines(docs).collect()} == {1, 2, 3}


def test_lines_whose_word_hashes_add_up_to_the_same_stay(spark):
    # Found by search: the low 40 bits of the words' hashes, counted from the line's end, have the same sum in both lines.
    one = "kador sedor midor vofel vofel lonus seban lofel"
    two = "sepax vodor runus tirit kafel voban vosol migim kador lofel"
    # Only lines that share a half with another one are compared at all.
    halves = [f"kador sedor midor vofel {prose(1, 4)}", f"sepax vodor runus tirit kafel {prose(2, 5)}"]
    docs = spark.createDataFrame(list(enumerate([one, two, *halves])), "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0


def test_words_are_compared_whatever_the_lengths_of_two_lines(spark):
    words = [prose(1, n).split() for n in (1, 2, 5, 8, 9, 10, 14)] + [["x"] * n for n in (8, 9, 10)] + [prose(1, 7).split() + ["y"]]
    rows = [(a, b, at) for a in words for b in words for at in range(max(len(a), len(b)) + 1)]
    found = (spark.createDataFrame(rows, "own array<string>, other array<string>, at int")
             .select("*", line_dedup._but_for_one_word(F.col("own"), F.col("other"), F.col("at")).alias("same")).collect())
    for own, other, at, same in found:
        short, long = sorted((own, other), key=len)
        want = (own[:at] == other[:at] and own[at + 1:] == other[at + 1:] if len(own) == len(other)
                else long[:at] + long[at + 1:] == short and at < len(long))
        assert same == want, (own, other, at)
