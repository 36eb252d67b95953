"""Mined URL rules rest on several pages."""

from mkopo.llm.url_filter import mine_block_rules

SCHEMA = "tokens array<string>, unwanted boolean"


def test_single_pages_make_no_rules(spark):
    # one unwanted URL with many parts has 2^20 combinations
    rows = [([f"path:part{i}" for i in range(20)], True)] + [([f"host:h{i}", "host:com"], False) for i in range(200)]
    rows += [(["host:spam", f"path:p{i}"], True) for i in range(5)] + [(["host:rare", f"path:q{i}"], True) for i in range(4)]
    rules = mine_block_rules(spark.createDataFrame(rows, SCHEMA))
    assert rules == [(("host:spam",), 1.0)]


def test_too_few_labels(spark):
    assert mine_block_rules(spark.createDataFrame([(["host:a"], True)] * 4, SCHEMA)) == []
    assert mine_block_rules(spark.createDataFrame([], SCHEMA)) == []


def test_copies_of_a_long_url(spark):
    long = ["host:spam", *[f"path:part{i}" for i in range(100)]]
    rows = [(long, True)] * 6 + [([f"host:h{i}"], False) for i in range(50)] + [([], False), (None, True)]
    assert mine_block_rules(spark.createDataFrame(rows, SCHEMA)) == [(tuple(sorted(long)), 1.0)]
