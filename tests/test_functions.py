"""Column expressions on small made-up rows, including malformed ones."""

from pyspark.sql import functions as F

from keelson.functions import char_length, full_match, parse_iso_millis, title_key, xml_unescape
from keelson.operators.summarize import state_label
from keelson.sources.publications import extract_record_fields, load_publications


def test_strict_dates_reject_invalid_text(spark):
    rows = [("2010-01-02T03:04:05.678",), ("junk",), ("2010-13-02T03:04:05.678",), (None,), ("2015-06-31T00:00:00.000",),
            ("2016-02-30T00:00:00.000",), ("2010-01-02 03:04:05.678",), ("2010-01-02T03:04:05",), ("",)]
    got = spark.createDataFrame(rows, "s string").select(parse_iso_millis("s").alias("t")).collect()
    assert got[0]["t"] is not None and got[0]["t"].microsecond == 678000
    assert all(r["t"] is None for r in got[1:])


def test_xml_unescape_decodes_once_and_keeps_spaces(spark):
    got = spark.createDataFrame([(" a &amp;amp; b&#xA;&lt;c&gt; ",), (None,)], "s string").select(
        xml_unescape("s").alias("u")
    ).collect()
    assert got[0]["u"] == " a &amp; b\n<c> "
    assert got[1]["u"] is None


def test_length_counts_code_points(spark):
    got = spark.createDataFrame([("a\U0001F600",), ("",)], "s string").select(char_length("s").alias("n")).collect()
    assert [r["n"] for r in got] == [2, 0]


def test_full_match_anchors_both_ends(spark):
    df = spark.createDataFrame([("a",), ("xay",), ("a\n",), (None,)], "s string")
    kept = df.filter(F.coalesce(full_match("s", "a"), F.lit(False))).collect()
    assert [r["s"] for r in kept] == ["a"]


def test_state_labels(spark):
    rows = [("Austin, TX",), ("TX, USA",), ("lives in NY",), ("Pierre SD",), ("",), (None,), ("seattle\twa",)]
    got = spark.createDataFrame(rows, "loc string").select(state_label("loc").alias("s")).collect()
    assert [r["s"] for r in got] == ["TX", "Unknown", "IN", "SD", "NullOrEmpty", "NullOrEmpty", "WA"]


def test_delimited_quotes(spark):
    df = spark.createDataFrame([("s", '1;"A, B; C, D";x'), ("s", "id;title;abstract;status;year;authors;url_doi;publisher;search_topic")],
                               "source string, line string")
    quoted = load_publications(df).collect()
    assert len(quoted) == 1 and quoted[0]["title"] == "A, B; C, D" and quoted[0]["id"] == 1
    plain = load_publications(df, quoted=False).collect()
    assert plain[0]["title"] == '"A, B'


def test_record_fields_first_element(spark):
    recs = [("<record><abstract>x</abstract></record>",), ("<record><title></title></record>",),
            ("<record><title>one\ntwo</title><title>second</title><year>MMXII</year></record>",)]
    got = extract_record_fields(spark.createDataFrame(recs, "record string"), {"title": "string", "year": "int"}).collect()
    assert [r["title"] for r in got] == [None, "", "one\ntwo"]
    assert got[2]["year"] is None


def test_title_key_normalizes_case_and_space(spark):
    got = spark.createDataFrame([("  On\tA  Study ",)], "t string").select(title_key("t").alias("k")).first()["k"]
    assert got == "on a study"


def test_row_attributes_last_repeat_wins(spark):
    from keelson.sources.forum import row_attributes

    line = '  <row Id="1" Body="a &amp; b" Id="2" Title="" />'
    got = spark.createDataFrame([(line,)], "line string").select(row_attributes("line").alias("m")).first()["m"]
    assert got == {"Body": "a &amp; b", "Id": "2", "Title": ""}


def test_multiway_join_multiplies_repeats(spark):
    from keelson.operators.joins import join_multiway

    t = spark.createDataFrame([("x",), ("x",), ("y",)], "title string")
    assert join_multiway([t, t, t, t], "title").filter("title = 'x'").count() == 16


def test_strict_dates_agree_with_python_on_random_text(spark):
    import datetime as dt
    import random

    rnd = random.Random(17)
    pieces = {
        "y": ["2010", "1999", "0000", "2024", "12345"],
        "m": ["01", "02", "06", "12", "13", "00", "7"],
        "d": ["01", "28", "29", "30", "31", "32"],
        "H": ["00", "23", "24"],
        "M": ["00", "59", "60"],
        "S": ["00", "59", "60"],
        "f": ["000", "999", "5", "1234"],
        "t": ["T", " ", "t"],
    }
    texts = []
    for _ in range(400):
        p = {k: rnd.choice(v) for k, v in pieces.items()}
        texts.append(f"{p['y']}-{p['m']}-{p['d']}{p['t']}{p['H']}:{p['M']}:{p['S']}.{p['f']}")

    def expected(s):
        import re

        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", s):
            return None
        try:
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
        except ValueError:
            return None

    df = spark.createDataFrame([(s,) for s in texts], "s string").select("s", parse_iso_millis("s").alias("t"))
    for row in df.collect():
        assert row["t"] == expected(row["s"]), row["s"]


def test_validation_splits_rows_and_keeps_reasons(spark):
    from keelson.sources.forum import classify_comments, rejected_comments, typed_comments

    rows = [(1, 1, 0, " t ", "2010-01-02T03:04:05.678", 5), (2, 1, 0, "x", "2010-13-02T03:04:05.678", 5),
            (3, 1, 0, "y", "2010-01-02T03:04:05.678", None), (4, 1, 0, "z", None, 6)]
    df = spark.createDataFrame(rows, "id long, post_id long, score int, text string, creation_date string, user_id long")
    c = classify_comments(df)
    valid = typed_comments(c).collect()
    rejected = {r["id"]: (r["creation_date"], r["reject_reason"]) for r in rejected_comments(c).collect()}
    assert [(r["id"], r["text"]) for r in valid] == [(1, " t ")]
    assert dict(typed_comments(c).dtypes)["creation_date"] == "timestamp_ntz"
    assert rejected == {2: ("2010-13-02T03:04:05.678", "unparseable creation_date"),
                        3: ("2010-01-02T03:04:05.678", "missing user_id"), 4: (None, "missing creation_date")}
