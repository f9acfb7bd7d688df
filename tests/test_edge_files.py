"""Parsing raw edge lines, including malformed ones made up for the test."""

from inkgraph.sources import edge_files as ef
from tests.conftest import rows

SCHEMA = "file string, line_no long, line string"


def lines(spark, *texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts, start=1)], SCHEMA)


def test_weighted_lines_and_reasons(spark):
    df = lines(spark, " 1\t2   7 extra", "", "  \t ", "2 3 3\r", "1 2", "1 x 3", "1 2 1.5", "# header",
               "+4 -5 006", "1 2 99999999999999999999", "1,2,3", "-9223372036854775808 1 2", "7\x0b 8 9")
    assert rows(ef.weighted_edges(df), "line_no", "src", "dst", "weight") == [
        (1, 1, 2, 7), (4, 2, 3, 3), (9, 4, -5, 6), (12, -9223372036854775808, 1, 2)]
    reasons = dict(rows(ef.quarantine(df), "line_no", "reason"))
    assert reasons == {5: "too_few_fields", 6: "not_integer", 7: "not_integer", 8: "too_few_fields",
                       10: "out_of_range", 11: "too_few_fields", 13: "not_integer"}


def test_plain_lines_accept_weighted_files(spark):
    df = lines(spark, "1 2 1.5", "1 x 3", "3 4", "5", "")
    assert rows(ef.plain_edges(df), "line_no", "src", "dst") == [(1, 1, 2), (3, 3, 4)]
    assert rows(ef.quarantine(df, weighted=False), "line_no", "reason") == [(2, "not_integer"), (4, "too_few_fields")]


def test_text_files_keep_line_numbers(spark, scratch):
    p = f"{scratch}/edges.txt"
    with open(p, "w") as f:
        f.write("1 2 7\n\n2 3 3\nbad\n")
    df = ef.read_edge_files(spark, p)
    assert rows(df, "line_no", "line") == [(1, "1 2 7"), (2, ""), (3, "2 3 3"), (4, "bad")]
    assert rows(ef.weighted_edges(df), "line_no", "src", "dst", "weight") == [(1, 1, 2, 7), (3, 2, 3, 3)]
