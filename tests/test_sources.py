"""Round trips: write small made-up tables in each text format into a fresh folder, read them
back with the library's readers and compare."""

import gzip
import os
import tempfile

from keelson.sinks import read_sequence_file, read_tsv, write_documents, write_sequence_file, write_tsv
from keelson.sources.text import read_csv_glob, read_gzip_text, read_key_value_text, read_text_lines, read_xml_records


def _tmp():
    return tempfile.mkdtemp(prefix="keelson-test-")


def test_text_and_gzip_lines(spark):
    d = _tmp()
    lines = ["a", " padded ", "", "x\ty"]
    with open(os.path.join(d, "plain.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(d, "packed.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    assert sorted(r["line"] for r in read_text_lines(spark, f"{d}/plain.txt").collect()) == sorted(lines)
    assert sorted(r["line"] for r in read_gzip_text(spark, f"{d}/packed.gz", 3).collect()) == sorted(lines)


def test_key_value_text_splits_at_first_tab(spark):
    d = _tmp()
    with open(os.path.join(d, "kv.txt"), "w") as f:
        f.write("1\ta\tb\n2\t\nnokey\n")
    got = sorted((r["key"], r["value"]) for r in read_key_value_text(spark, d).collect())
    assert got == [("1", "a\tb"), ("2", ""), ("nokey", None)]


def test_csv_glob_keeps_quotes_and_spaces(spark):
    d = _tmp()
    for i in range(2):
        with open(os.path.join(d, f"prices_{i}.csv"), "w") as f:
            f.write(f'EX,S{i},"1,5", 2 ,\n')
    rows = read_csv_glob(spark, f"{d}/prices_*.csv", "a string, b string, c string, d string, e string").collect()
    assert sorted((r["b"], r["c"], r["d"], r["e"]) for r in rows) == [("S0", "1,5", " 2 ", None), ("S1", "1,5", " 2 ", None)]


def test_xml_records_across_lines(spark):
    d = _tmp()
    with open(os.path.join(d, "recs.xml"), "w") as f:
        f.write('<?xml version="1.0"?>\n<records>\n<record>\n  <title>A &amp; B</title>\n</record>\n'
                "<record><title>C</title></record>\n</records>\n")
    got = [r["record"] for r in read_xml_records(spark, d).collect()]
    assert got == ["<record>\n  <title>A &amp; B</title>\n</record>", "<record><title>C</title></record>"]


def test_tsv_round_trip_with_tabs_quotes_and_newlines(spark):
    rows = [(1, " a\tb ", 'say "hi"'), (2, "line\nbreak", ""), (3, None, "x"), (4, 'a \\"quoted\\" \t agent\\', None), (5, '"', "\\")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    out = _tmp() + "/tsv"
    write_tsv(df, out)
    back = read_tsv(spark, out, "id long, a string, b string").collect()
    assert sorted(map(tuple, back)) == rows


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([(5,), (2**40,), (7,)], "user_id long")
    out = _tmp() + "/seq"
    write_sequence_file(df, "user_id", None, out)
    back = read_sequence_file(spark, out, "user_id", "one").collect()
    assert sorted(int(r["user_id"]) for r in back) == [5, 7, 2**40]


def test_documents_keep_empty_and_null_fields(spark):
    df = spark.createDataFrame([("EX", "", None, "-1.5")], "a string, b string, c string, d string")
    out = _tmp() + "/docs"
    write_documents(df, out)
    back = spark.read.schema("a string, b string, c string, d string").json(out).first()
    assert (back["a"], back["b"], back["c"], back["d"]) == ("EX", "", None, "-1.5")
    text = spark.read.text(out).first()["value"]
    assert '"c":null' in text


def test_xml_folder_converts_to_tsv(spark):
    from keelson.plans.publications import convert_xml_files

    d = _tmp()
    with open(os.path.join(d, "a.xml"), "w") as f:
        f.write("<records>\n<record><title>T1</title><year>2012</year></record>\n"
                "<record><title>T2</title><year>MMXII</year><publisher>P</publisher></record>\n</records>\n")
    out = _tmp() + "/tsv"
    convert_xml_files(spark, d, out)
    back = read_tsv(spark, out, "title string, abstract string, year int, publisher string").collect()
    assert sorted((r["title"], r["year"], r["publisher"]) for r in back) == [("T1", 2012, None), ("T2", None, "P")]


def test_writers_never_replace_an_existing_folder(spark):
    import pytest

    df = spark.createDataFrame([(1, "a")], "id long, s string")
    out = _tmp() + "/once"
    write_tsv(df, out)
    with pytest.raises(Exception):
        write_tsv(df, out)
    assert read_tsv(spark, out, "id long, s string").count() == 1


def test_spread_only_applies_to_tables_in_few_splits(spark):
    from keelson.tables import read_table

    d = _tmp()
    spark.range(100).coalesce(1).write.parquet(f"{d}/one.parquet")
    slots = spark.sparkContext.defaultParallelism
    assert read_table(spark, d, "one", spread=True).rdd.getNumPartitions() == slots
    assert read_table(spark, d, "one").rdd.getNumPartitions() == 1
    assert read_table(spark, d, "one", spread=True).count() == 100
