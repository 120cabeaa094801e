import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kgframe.functions.terms import TRIPLE_COLUMNS
from kgframe.sources.ntriples import classify_ntriples, parse_ntriples, read_ntriples
from tests.ntriples_oracle import parse_line

# Hand-written lines covering the grammar's corners; names and values are made up for the test.
ODD_LINES = [
    '<http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .',
    '<http://ex.org/a>\t<http://ex.org/p>  "x"  . ',
    '<http://ex.org/a> <http://ex.org/p> "tab\\there \\"q\\" back\\\\n slash" .',
    '<http://ex.org/a> <http://ex.org/p> "caf\\u00E9 \\U0001F600 \\uD83D\\uDE00" .',
    '<http://ex.org/a> <http://ex.org/p> "Hello"@EN-gb .',
    '<http://ex.org/a> <http://ex.org/p> ""^^<http://www.w3.org/2001/XMLSchema#string> .',
    '<http://ex.org/a> <http://ex.org/p> "" .',
    '<http://ex.org/a> <http://ex.org/p> "12.0"^^<http://www.w3.org/2001/XMLSchema#long> . # trailing note',
    '<http://ex.org/a> <http://ex.org/p> "http://ex.org/b" .',
    '_:c0 <http://ex.org/p> _:c1 .',
    '_:n.1 <http://ex.org/p> _:x.',
    '<http://ex.org/a> <http://ex.org/p> "raw é ü ж 😀" .\r',
    '# a comment line',
    '',
    '   \t ',
    '<http://ex.org/a> <http://ex.org/p> "no dot"',
    '< http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .',
    '<http://ex.org/a <http://ex.org/p> <http://ex.org/b> .',
    '<http://ex.org/a> <http://ex.org/p> x"^^<http://www.w3.org/2001/XMLSchema#long> .',
    '<http://ex.org/a> <http://ex.org/p> "unbalanced .',
    '<http://ex.org/a> <http://ex.org/p> "bad \\x escape" .',
    '<http://ex.org/a> <http://ex.org/p> <http://ex.org/b> . extra',
    'http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .',
]


def lines_df(spark, lines, file_name="f.nt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_classify_matches_python_parser(spark):
    got = {r.line_no: r for r in classify_ntriples(lines_df(spark, ODD_LINES)).collect()}
    for i, line in enumerate(ODD_LINES, start=1):
        cls, triple = parse_line(line)
        assert got[i].line_class == cls, line
        if triple:
            assert tuple(got[i][c] for c in TRIPLE_COLUMNS) == triple, line


def test_escapes_and_terms(spark):
    rows = {r.line_no: r for r in parse_ntriples(lines_df(spark, ODD_LINES)).collect()}
    assert rows[3].o == 'tab\there "q" back\\n slash'
    assert rows[4].o == "café 😀 😀"
    assert (rows[5].o_datatype, rows[5].o_lang) == ("http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en-gb")
    assert rows[6].o == "" and rows[7].o_datatype.endswith("#string")
    assert rows[9].o_kind == "literal" and rows[9].o == "http://ex.org/b"
    assert (rows[10].s, rows[10].s_kind, rows[10].o, rows[10].o_kind) == ("c0", "blank", "c1", "blank")
    assert (rows[11].s, rows[11].o) == ("n.1", "x")
    assert rows[12].o == "raw é ü ж 😀"
    assert rows[1].o_datatype is None and rows[1].o_lang is None


def test_long_literal_does_not_overflow(spark):
    # A 60 000-character literal, half of it escapes, made up for the test.
    text = "\\u00e9a\\n" * 7500 + "b" * 15000
    line = f'<http://ex.org/a> <http://ex.org/p> "{text}" .'
    row = parse_ntriples(lines_df(spark, [line])).collect()[0]
    assert row.o == "éa\n" * 7500 + "b" * 15000


def _escape(value: str) -> str:
    out = []
    for ch in value:
        if ch in '"\\':
            out.append("\\" + ch)
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ord(ch) > 0xFFFF:
            out.append(f"\\U{ord(ch):08X}")
        elif ord(ch) > 0x7E or ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "".join(out)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=1, max_size=8))
def test_literals_survive_escaping(spark, values):
    lines = [f'<http://ex.org/s{i}> <http://ex.org/p> "{_escape(v)}" .' for i, v in enumerate(values)]
    got = sorted((r.line_no, r.o) for r in parse_ntriples(lines_df(spark, lines)).collect())
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def test_result_does_not_depend_on_partitioning(spark):
    df = lines_df(spark, ODD_LINES * 5)
    one = sorted(map(tuple, parse_ntriples(df.coalesce(1)).collect()))
    many = sorted(map(tuple, parse_ntriples(df.repartition(7)).collect()))
    assert one == many


def test_read_files_numbers_lines_per_file(spark, tmp_folder):
    # The same blank label in two files stays one label, as written.
    for name, lines in {"a.nt": ODD_LINES[:4] + ["_:c0 <http://ex.org/p> \"1\" ."], "b.nt": ["", "_:c0 <http://ex.org/p> \"2\" ."]}.items():
        with open(f"{tmp_folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_ntriples(spark, tmp_folder).collect()
    got = sorted((r.file_name, r.line_no, r.s) for r in rows)
    assert ("b.nt", 2, "c0") in got and ("a.nt", 5, "c0") in got
    assert len(rows) == 6


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_table_lines_match_python_parser(spark, data_dir, sf):
    lines = spark.read.parquet(f"{data_dir}/{sf}/nt_lines.parquet")
    got = {(r.file_name, r.line_no): r for r in classify_ntriples(lines).collect()}
    for r in lines.collect():
        cls, triple = parse_line(r.line)
        row = got[(r.file_name, r.line_no)]
        assert row.line_class == cls, r.line
        if triple:
            assert tuple(row[c] for c in TRIPLE_COLUMNS) == triple, r.line


def test_malformed_lines_can_fail_the_job(spark):
    good = lines_df(spark, ODD_LINES[:14])
    assert parse_ntriples(good, on_malformed="raise").count() == parse_ntriples(good).count()
    with pytest.raises(Exception, match="malformed N-Triples line f.nt:16"):
        parse_ntriples(lines_df(spark, ODD_LINES), on_malformed="raise").collect()


def test_blank_nodes_can_be_scoped_per_file(spark):
    rows = [("a.nt", 1, "_:b0 <http://ex.org/p> _:b1 ."), ("b.nt", 1, "_:b0 <http://ex.org/p> <http://ex.org/x> .")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    plain = {(r.file_name, r.s) for r in parse_ntriples(df).collect()}
    assert plain == {("a.nt", "b0"), ("b.nt", "b0")}
    scoped = parse_ntriples(df, scope_blank_nodes=True).collect()
    subjects = {r.file_name: r.s for r in scoped}
    assert subjects["a.nt"] != subjects["b.nt"] and all(s.endswith("-b0") for s in subjects.values())
    a = [r for r in scoped if r.file_name == "a.nt"][0]
    assert a.o.endswith("-b1") and a.o.split("-")[0] == a.s.split("-")[0]


def test_more_grammar_corners(spark):
    # Lines made up for the test.
    lines = [
        '<http://ex.org/a> <http://ex.org/p> "bad \\U00110000 high \\UD800DC00 lone \\uDC00" .',
        '<http://ex.org/\\u00E9> <http://ex.org/p> <http://ex.org/x\\U0001F600> .',
        '_:été-1 <http://ex.org/p> _:x_y.z .',
        '<http://ex.org/a> <http://ex.org/p> "v"@zh-Hant-TW .',
        '<http://ex.org/a> <http://ex.org/p> "v"@en-1 .',
        '<http://ex.org/a> <http://ex.org/p> "v"@-en .',
        '<http://ex.org/a> <http://ex.org/p> "v"^^<http://ex.org/dt> .',
        '<http://ex.org/a><http://ex.org/p>"tight".',
        '<http://ex.org/a> <http://ex.org/p> "a\\\\"b" .',
    ]
    got = {r.line_no: r for r in classify_ntriples(lines_df(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        cls, triple = parse_line(line)
        assert got[i].line_class == cls, line
        if triple:
            assert tuple(got[i][c] for c in TRIPLE_COLUMNS) == triple, line
    assert got[1].o == "bad � high � lone �"
    assert got[2].s == "http://ex.org/\\u00E9"
    assert (got[3].s, got[3].o) == ("été-1", "x_y.z")
    assert got[4].o_lang == "zh-hant-tw" and got[5].o_lang == "en-1"
    assert got[6].line_class == "malformed"
    assert got[8].o == "tight" and got[9].line_class == "malformed"
