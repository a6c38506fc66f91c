"""Links between rows of a key and the key's first document."""

import random

from tripforge.llm.substrings import links_to_first


def test_keys_that_fill_several_ranges_match_a_plain_version(spark):
    draw = random.Random(5)
    # One key holds most rows, so that it starts, fills and ends ranges.
    rows = [(draw.choice([-3, 7, 7, 7, 7, 7, 8, *range(20, 60)]), draw.randrange(400), n) for n in range(3000)]
    rows += [(7, row[1], row[2]) for row in rows[:100]]
    first = {}
    for key, doc_id, place in sorted(rows):
        first.setdefault(key, (doc_id, place))
    expected = {(place, first[key][1]) for key, doc_id, place in rows if doc_id > first[key][0]}
    table = spark.createDataFrame(rows, "key long, doc_id long, place long")
    assert {tuple(row) for row in links_to_first(table, "key", ["place"]).collect()} == expected


def test_a_table_without_rows_has_no_links(spark):
    table = spark.createDataFrame([], "key long, doc_id long, place long")
    assert links_to_first(table, "key", ["place"]).collect() == []
